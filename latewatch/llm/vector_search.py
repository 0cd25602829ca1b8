"""Nearest vectors by collision counting over sorted projections.

Each index block holds its vectors' projections on random lines, each line as
one sorted array.  A query opens a window around its own projection on every
line and widens all windows step by step (virtual rehashing: no second index
is built for a wider bucket).  A vector that lies in enough windows is
verified with the exact measure.  A query stops once its last nearest vector
found is within the radius that the windows cover.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

INDEX_BLOCK = 32_768
QUERY_BLOCK = 8_192


class SortedProjections:
    """The index of one block of vectors."""

    def __init__(self, vectors: np.ndarray, lines: int = 40, seed: int = 11):
        self.vectors = vectors.astype(np.float64)
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        projected = (self.vectors / self.norms[:, None]) @ self.axes
        self.order = np.argsort(projected, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(projected.T, self.order, axis=1)
        # A vector at the windows' radius lies in 68% of them, one at twice the radius in 38%.
        self.threshold = int(0.5 * lines)

    def search(self, query: np.ndarray, k: int, allowed: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest allowed vectors found, ties by id, each id once."""
        query = query.astype(np.float64)
        norm = np.sqrt((query * query).sum())
        centre = (query / norm) @ self.axes
        count, size = np.zeros(len(self.vectors), np.int32), len(self.vectors)
        low = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre, strict=True)])
        high, verified = low.copy(), ~allowed
        found, scores = np.empty(0, np.int64), np.empty(0)
        radius = 0.25
        while True:
            new = []
            for line, (values, order) in enumerate(zip(self.values, self.order, strict=True)):
                start, stop = np.searchsorted(values, (centre[line] - radius, centre[line] + radius))
                new += [order[start : low[line]], order[high[line] : stop]]
                low[line], high[line] = min(start, low[line]), max(stop, high[line])
            count += np.bincount(np.concatenate(new), minlength=size)
            # Vectors are at most 2 apart: the last step takes all that are left.
            fresh = np.flatnonzero(~verified & ((count >= self.threshold) | (radius > 2)))
            if len(fresh):
                verified[fresh] = True
                cosines = (self.vectors[fresh] * query).sum(axis=1) / (self.norms[fresh] * norm)
                found, scores = np.append(found, fresh), np.append(scores, cosines)
                best = np.lexsort((ids[found], -scores))
                best = best[np.sort(np.unique(ids[found[best]], return_index=True)[1])[:k]]
                found, scores = found[best], scores[best]
            reached = len(found) == k and 2 - 2 * scores[-1] <= radius * radius
            if reached or radius > 2:
                return found, scores
            radius *= 1.25


def _search_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = []
    if len(queries) and len(block):
        index, ids = SortedProjections(np.stack(block["vector"])), block["id"].to_numpy()
        queries = queries.drop_duplicates(["id", "query_vector"])
        for query_id, query_vector, vector in zip(queries["id"], queries["query_vector"], queries["vector"], strict=True):
            found, scores = index.search(vector, k, ids != query_id, ids)
            rows += [(query_id, query_vector, ids[at], score) for at, score in zip(found, scores, strict=True)]
    return pd.DataFrame(rows, columns=["query_id", "query_vector", "id", "score"])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, *, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query: ``query_id, rank, vec_id, score, query_vector``.

    Both tables have an id and a vector column; a query never finds a row of
    its own id.  Ranks start at 1, equal cosines rank by smaller id, and a
    query has fewer rows only where fewer candidates exist.  Cosines are
    computed in double precision from the original vectors.

    Repeated rows count once.  Where several vectors share an id, a query
    finds that id once, by its nearest vector; queries that share an id are
    told apart by ``query_vector``, a hash of the vector, and each has ranks
    of its own.

    Rows without an id, and vectors that are null, empty, all zero or hold a
    null, infinite or undefined component take no part.  Vectors of different
    lengths are not compared.  Every vector is indexed: both tables are dealt
    into blocks of bounded size and each block of queries visits every block
    of vectors.
    """
    def usable(table: DataFrame) -> DataFrame:
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (
            table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
            .filter(F.col("id").isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists("vector", lambda x: x != 0))
            .withColumn("length", F.size("vector"))
        )

    base, asked = usable(vectors), usable(queries).withColumn("query_vector", F.xxhash64("vector"))
    blocks = -(-base.count() // INDEX_BLOCK) or 1
    query_blocks = -(-asked.count() // QUERY_BLOCK) or 1

    def dealt(table: DataFrame, own: int, others: int, name: str, other: str) -> DataFrame:
        return table.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    keys = ["length", "block", "query_block"]
    kind = base.schema["id"].dataType.simpleString()
    found = (
        dealt(asked, query_blocks, blocks, "query_block", "block").groupBy(*keys)
        .cogroup(dealt(base, blocks, query_blocks, "block", "query_block").groupBy(*keys))
        .applyInPandas(lambda q, b: _search_block(q, b, k), f"query_id {kind}, query_vector long, id {kind}, score double")
    )
    nearest = Window.partitionBy("query_id", "query_vector").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score", "query_vector")
    )
