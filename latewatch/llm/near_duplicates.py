"""Near-duplicate documents by a multi-index Hamming join over minhash signatures.

A document's signature holds the 16-bit minima of 64 hash functions over its
word shingles, four to a 64-bit block.  Two signatures that differ in at most
31 of the 64 places agree, in at least one of the 16 blocks, in three of its
four places or all: 16 blocks with two errors each would make 32.  So each
block is indexed four times, with each place masked out in turn, and every
pair within the distance shares an index key.  Documents of similarity 0.75
differ in 16 places on average, and in more than 31 once in 70,000 pairs.

Documents that meet under a key, directly or through others, form a family,
and families are compared inside tasks: signatures first, then the full
shingle sets of pairs within the distance.  Only links that join groups leave a
task, so a family gives fewer links than it has members.  A large family is cut
into blocks, and each pair of blocks is a task's work.  Documents with equal
sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from latewatch.llm.components import connected_components
from latewatch.llm.stored import stored
from latewatch.llm.words import shingle_set, word_hashes

BLOCKS = 16
PLACES = 4 * BLOCKS
MOST_ERRORS = 2 * BLOCKS - 1

# The most that one block of a family holds: bounds the memory of a task.
BLOCK_DOCUMENTS = 2_048
BLOCK_SHINGLES = 1 << 20

_PLACE = 0xFFFF


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def signature(shingles: np.ndarray, seed: int = 7) -> np.ndarray:
    """The 64 minima of a shingle set, cut to 16 bits each and packed into 16 signed 64-bit blocks."""
    draws = np.random.default_rng(seed).integers(0, 2**32, (2, PLACES), dtype=np.uint32)
    flips, factors = draws[0], draws[1] | np.uint32(1)
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(PLACES, 2**32 - 1, np.uint32)
    for start in range(0, len(halves), 512):  # small blocks stay in the processor's cache
        np.minimum(least, ((halves[start : start + 512, None] ^ flips) * factors).min(axis=0), out=least)
    return (least & np.uint32(_PLACE)).astype("<u2").view("<i8")


@word_hashes.emptied_after
def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, counts, digests, signatures = [], [], [], []
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            shingles = shingle_set(text.as_py(), size)
            ids.append(key.as_py())
            counts.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(signature(shingles) if len(shingles) else None)
        yield pa.record_batch(
            [pa.array(ids, batch.column(0).type), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(signatures, pa.list_(pa.int64()))],
            ["id", "n_shingles", "digest", "blocks"])


@word_hashes.emptied_after
def _with_shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py(), size).view(np.int64) for text in batch.column("text")]
        kept = [name for name in batch.schema.names if name != "text"]
        yield pa.record_batch([*batch.select(kept).columns, pa.array(sets, pa.list_(pa.int64()))], [*kept, "shingles"])


def _index_keys(blocks: Column) -> Column:
    masks = [_signed(~(_PLACE << 16 * place) & (1 << 64) - 1) for place in range(4)]
    return F.array(*[
        F.xxhash64(F.lit(4 * i + j), F.get(blocks, F.lit(i)).bitwiseAND(F.lit(mask)))
        for i in range(BLOCKS) for j, mask in enumerate(masks)
    ])


def joining_links(
    signatures: np.ndarray, sets: list[np.ndarray], in_first: np.ndarray, in_second: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links between two blocks that are enough to join all groups which links between them join.

    ``signatures`` has one row of 64 places for each document and ``sets`` its
    shingles.  The blocks may be one and the same.
    """
    sizes, codes = np.array([len(found) for found in sets]), np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(sum(map(len, codes)) + 1, bool)
    group, links, second = np.arange(len(sets)), [], np.flatnonzero(in_second)
    for at in np.flatnonzero(in_first):
        others = second[(group[second] != group[at]) & ((second > at) | ~in_first[second])]
        others = others[100 * np.minimum(sizes[others], sizes[at]) >= percent * np.maximum(sizes[others], sizes[at])]
        others = others[(signatures[others] != signatures[at]).sum(axis=1) <= MOST_ERRORS]
        if not len(others):
            continue
        marked[codes[at]] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(marked[np.concatenate([codes[other] for other in others])], starts, dtype=np.int64)
        marked[codes[at]] = False
        for other in others[100 * shared >= percent * (sizes[others] + sizes[at] - shared)]:
            if group[other] != group[at]:
                links.append((at, other))
                group[group == group[other]] = group[at]
    return links


def near_copy_groups(texts: list[str], percent: int = 75, shingle_words: int = 5) -> np.ndarray:
    """A group number for each of a few thousand texts with words, equal for texts that links join."""
    sets = [shingle_set(text, shingle_words) for text in texts]
    signatures = np.array([signature(found) for found in sets])
    masks = np.array([_signed(~(_PLACE << 16 * place) & (1 << 64) - 1) for place in range(4)])
    keys = (signatures[:, :, None] & masks).reshape(len(sets), -1)
    group = np.arange(len(sets))

    def join(a: int, b: int) -> None:
        if group[a] != group[b]:
            group[group == group[b]] = group[a]

    # Families first: texts that share an index key, whatever its block.
    for key in keys.T:
        order = np.argsort(key, kind="stable")
        for at in np.flatnonzero(key[order][1:] == key[order][:-1]):
            join(order[at], order[at + 1])
    families, group = group, np.arange(len(sets))
    numbers, sizes = np.unique(families, return_counts=True)
    for number in numbers[sizes > 1]:
        members = np.flatnonzero(families == number)
        all_of_them = np.ones(len(members), bool)
        for a, b in joining_links(
                signatures[members].view("<u2"), [sets[at] for at in members], all_of_them, all_of_them, percent):
            join(members[a], members[b])
    return group


def _compare(table: pa.Table, percent: int) -> pa.Table:
    ids = table["id"].combine_chunks()
    signatures = np.array(table["blocks"].to_pylist(), "<i8").view("<u2")
    sets = [found.values.to_numpy() for found in table["shingles"]]
    block, first, second = (table[name].to_numpy() for name in ("block", "first", "second"))
    links = np.array(joining_links(signatures, sets, block == first, block == second, percent), np.int64).reshape(-1, 2)
    return pa.table([ids.take(pa.array(links[:, 0])), ids.take(pa.array(links[:, 1]))], ["a", "b"])


def near_duplicate_classes(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id reachable over links, its own
    included) and ``kept`` (whether it is that document).

    ``percent`` below 75 would let linked pairs exceed the signature distance
    the index covers, and raises an error.  Texts that are null, empty or
    only white space have no shingles and stay alone; very long texts are
    read whole.  Rows repeated under one id are one document and get equal
    results.  A row without an id belongs to the component of documents with an
    equal shingle set, and isn't kept then; if there are none, its component
    is null and it is kept.  Other columns are ignored, so their names can't clash.
    """
    if percent < 75:
        raise ValueError("the signature index covers similarities of 75 percent or more")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = stored(
        texts.mapInArrow(
            lambda batches: _sign(batches, shingle_words),
            f"id {kind}, n_shingles long, digest binary, blocks array<long>"),
        "signatures",
    )
    with_words = signed.filter("id is not null and n_shingles > 0")

    copies = stored(
        with_words.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter("first < last").select("digest", "first"),
        "copies",
    )
    nodes = with_words.join(copies.select("digest", F.col("first").alias("node")), "digest", "left").withColumn(
        "node", F.coalesce("node", "id"))
    singles = stored(
        nodes.filter("id = node").select("id", "n_shingles", "blocks").dropDuplicates(["id"]), "nodes")

    links = _links(singles, texts, percent, shingle_words)
    joined = connected_components(links).withColumnRenamed("node", "first")
    in_copies = copies.join(joined, "first", "left").select("digest", F.coalesce("component", "first").alias("of_copies"))
    return (
        signed.join(in_copies, "digest", "left")
        .join(joined.withColumnRenamed("first", "id"), "id", "left")
        .select(
            F.col("id").alias(id_column), "n_shingles",
            F.coalesce("of_copies", "component", "id").alias("component_id"))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )


def _families(nodes: DataFrame) -> DataFrame:
    """``node, component`` of the documents that meet others under index keys."""
    keyed = nodes.select("id", F.explode(_index_keys(F.col("blocks"))).alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).filter("leader < last")
    meetings = keyed.join(leaders.select("key", "leader"), "key").filter("id > leader")
    return connected_components(meetings.select(F.col("leader").alias("a"), F.col("id").alias("b")))


def _links(nodes: DataFrame, texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Enough links between distinct shingle sets to join every component."""
    members = stored(
        nodes.join(_families(nodes).select(F.col("node").alias("id"), F.col("component").alias("family")), "id"), "families")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES))
    large = members.groupBy("family").agg(blocks.alias("blocks_in_family")).filter("blocks_in_family > 1")
    cut = F.coalesce("blocks_in_family", F.lit(1))
    placed = members.join(large, "family", "left").select(
        "id", "family", "blocks", cut.alias("cut"), F.pmod(F.xxhash64("id"), cut).alias("block"))

    kind = texts.schema["id"].dataType.simpleString()
    # Every block meets each block of its family, itself included.
    tasks = texts.join(placed, "id").mapInArrow(
        lambda batches: _with_shingles(batches, shingle_words),
        f"id {kind}, family {kind}, blocks array<long>, cut long, block long, shingles array<long>",
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cut") - 1))).select(
        "id", "family", "blocks", "shingles", "block", F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"))
    return stored(
        tasks.groupBy("family", "first", "second").applyInArrow(lambda table: _compare(table, percent), f"a {kind}, b {kind}"),
        "links")
