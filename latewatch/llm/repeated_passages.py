"""Passages that repeat across documents, found with a sparse suffix index.

A suffix is kept only where its first words are a minimiser: the run of 20
words with the smallest hash among all that start within a stretch of 31.
The choice depends on the words alone, so any passage of 50 words shared by
two documents has a kept suffix at the same place in both.  Kept suffixes are
sorted by their first 20 words (by the hash of these, as any order will do that
puts equal ones side by side) and compared with their neighbours.  Where a
neighbour lies in another document, the match is extended to the left and right
by comparing every 50-word run around it.  The document with the smallest id
keeps the passage, all others lose it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from latewatch.llm.stored import stored
from latewatch.llm.words import hash_runs, hash_text

SUFFIX_WORDS = 20
#: Bytes of text hashed together: enough documents to share each array operation, and little memory.
_BYTES_AT_ONCE = 1 << 20
_WORD = re.compile(r"[^ \t-\r]+")


def _smallest(values: np.ndarray, stretch: int) -> np.ndarray:
    """The smallest of each ``stretch`` consecutive values."""
    done = 1
    while done < stretch:
        step = min(done, stretch - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def minimisers(runs: np.ndarray, stretch: int, inside: np.ndarray | None = None) -> np.ndarray:
    """Positions of the smallest hash (the first, if equal) in each stretch of ``stretch`` runs.

    ``inside`` tells, for the start of each stretch, whether it counts.
    """
    if len(runs) < stretch:
        return np.empty(0, np.int64)
    least = _smallest(runs, stretch)
    inside = np.ones(len(least), bool) if inside is None else inside[: len(least)]
    # A stretch has the position of the one before, unless that was its first run or a smaller one came in.
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (runs[: len(least) - 1] == least[:-1])
    starts = np.flatnonzero(new)
    return np.lib.stride_tricks.sliding_window_view(runs, stretch)[starts].argmin(axis=1) + starts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``_BYTES_AT_ONCE`` of text, which is column 1; a longer text is alone."""
    for batch in batches:
        ends, start = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < batch.num_rows:
            most = (ends[start - 1] if start else 0) + _BYTES_AT_ONCE
            end = max(start + 1, int(np.searchsorted(ends, most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one text after the other, and where each text begins, with the end."""
    data = texts.cast(pa.binary()).to_pylist()
    hashes, starts = hash_text(b"\n".join(data))
    return hashes, np.searchsorted(starts, np.append(0, np.cumsum([len(text) + 1 for text in data], dtype=np.int64)))


def _suffixes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The kept suffixes of each document; those that begin alike are one row with all their places."""
    for batch in _slices(batches):
        words, bounds = _hashed(batch.column(1))
        owners, runs = np.repeat(np.arange(batch.num_rows), np.diff(bounds)), hash_runs(words, SUFFIX_WORDS)
        kept = minimisers(runs, least - SUFFIX_WORDS + 1, np.arange(len(words)) + least <= bounds[1:][owners])
        kept = kept[np.lexsort((runs[kept], owners[kept]))]
        hashes, owners = runs[kept], owners[kept]
        first = np.ones(len(kept), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        offsets = np.append(np.flatnonzero(first), len(kept)).astype(np.int32)
        yield pa.record_batch(
            [pa.array(hashes[first].view(np.int64)), batch.column(0).take(pa.array(owners[first])),
             pa.ListArray.from_arrays(offsets, (kept - bounds[owners]).astype(np.int32))],
            ["hash", "id", "places"])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those that begin like the one before or after (``matched``).

    The first and last row of a partition are returned in any case, marked
    ``at_edge``, as they have a neighbour in another partition.
    """
    held, like_earlier, at_start = None, False, True
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        hashes = batch.column("hash").to_numpy()
        matched, at_edge = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
        matched[0], at_edge[0] = like_earlier, at_start
        matched[1:] = hashes[1:] == hashes[:-1]
        held, like_earlier = batch.slice(len(hashes) - 1), bool(matched[-1])
        matched[:-1] |= matched[1:]
        at_start = at_start and len(hashes) == 1
        yield _chosen(batch.slice(0, len(hashes) - 1), matched[:-1], at_edge[:-1])
    if held is not None:
        yield _chosen(held, np.array([like_earlier]), np.array([True]))


def _chosen(rows: pa.RecordBatch, matched: np.ndarray, at_edge: np.ndarray) -> pa.RecordBatch:
    marked = rows.append_column("matched", pa.array(matched)).append_column("at_edge", pa.array(at_edge))
    return marked.filter(pa.array(matched | at_edge))


def _runs_around(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Every run of ``least`` words that holds one of the document's matched suffix starts."""
    for batch in _slices(batches):
        words, bounds = _hashed(batch.column(1))
        owners, runs = np.repeat(np.arange(batch.num_rows), np.diff(bounds)), hash_runs(words, least)
        matched = batch.column(2)
        of = np.repeat(np.arange(batch.num_rows), pc.list_value_length(matched).to_numpy(zero_copy_only=False))
        last = matched.flatten().to_numpy(zero_copy_only=False) + bounds[of]
        first = np.maximum(last - (least - SUFFIX_WORDS), bounds[of])
        last = np.minimum(last, bounds[of + 1] - least)
        first, last = first[first <= last], last[first <= last]
        # Stretches of runs overlap: one counts from its first run until after its last.
        opened = np.bincount(first, minlength=len(words) + 1) - np.bincount(last + 1, minlength=len(words) + 1)
        places = np.flatnonzero(np.cumsum(opened))
        owners = owners[places]
        yield pa.record_batch(
            [pa.array(runs[places].view(np.int64)), batch.column(0).take(pa.array(owners)),
             pa.array((places - bounds[owners]).astype(np.int32))],
            ["hash", "id", "place"])


def _like_a_neighbour(suffixes: DataFrame) -> DataFrame:
    """``id, matched``: the places where a document's suffixes begin like one of another document.

    Suffixes are split by hash and id, so one that very many documents share
    is spread over tasks.  What lies on both sides of a split is told from the
    rows at the edges, two for each partition.
    """
    kind = suffixes.schema["id"].dataType.simpleString()
    compared = stored(
        suffixes.repartitionByRange("hash", "id").sortWithinPartitions("hash", "id").mapInArrow(
            _compare_neighbours, f"hash long, id {kind}, places array<int>, matched boolean, at_edge boolean"),
        "compared_suffixes")
    across = compared.filter("at_edge").groupBy("hash").agg(F.count("*").alias("edges")).filter("edges > 1")
    return compared.join(F.broadcast(across), "hash", "left").filter("matched or edges is not null").groupBy("id").agg(
        F.flatten(F.collect_list("places")).alias("matched"))


def repeated_passages(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50
) -> DataFrame:
    """Where documents repeat ``min_words`` words or more of a document with a smaller id.

    Returns one row ``id, starts`` per document that repeats others: the
    sorted word positions at which repeated runs of exactly ``min_words``
    words start.  Longer passages are runs that overlap.  Rows without an id
    or text take part in nothing; a repetition within one document is no
    match, nor is one between rows that share an id.
    """
    if min_words <= SUFFIX_WORDS:
        raise ValueError(f"a passage must be longer than {SUFFIX_WORDS} words")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(
        "id is not null and text is not null")
    kind = texts.schema["id"].dataType.simpleString()
    suffixes = stored(
        texts.mapInArrow(lambda batches: _suffixes(batches, min_words), f"hash long, id {kind}, places array<int>"), "suffixes")
    runs = stored(
        texts.join(_like_a_neighbour(suffixes), "id").select("id", "text", "matched").mapInArrow(
            lambda batches: _runs_around(batches, min_words), f"hash long, id {kind}, place int"),
        "runs",
    )
    shared = stored(
        runs.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter("first < last").select("hash", "first"),
        "shared_runs",
    )
    return (
        runs.join(shared, "hash").filter("id > first")
        .groupBy("id").agg(F.sort_array(F.collect_set("place")).alias("starts"))
    )


def without_runs(text: str, starts: np.ndarray, length: int) -> str:
    """``text`` without the words of the runs of ``length`` words at ``starts``, nor the white space after them."""
    offsets = [match.start() for match in _WORD.finditer(text)] + [len(text)]
    kept, done = [text[: offsets[0]]], 0
    for start in starts:
        if start > done:
            kept.append(text[offsets[done] : offsets[start]])
        done = max(done, start + length)
    kept.append(text[offsets[min(done, len(offsets) - 1)] :])
    return "".join(kept)


def drop_repeated_passages(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50
) -> DataFrame:
    """``docs`` with every passage of ``min_words`` words or more left only in the document with the smallest id.

    Returns all rows and columns of ``docs`` with a shortened text, and
    ``repeated_words``, the number of words removed (it replaces a column of
    that name).  A document that is one whole copy keeps its row with an
    empty text.  Null, empty and short texts come back unchanged.
    """
    found = repeated_passages(docs, id_column=id_column, text_column=text_column, min_words=min_words)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([
            text if places is None else without_runs(text, places, min_words)
            for text, places in zip(texts, starts, strict=True)
        ], dtype=object)

    # Else a filter on the new text would be moved below this step, and every text cut twice, by two Python processes.
    cut = cut.asNondeterministic()
    covered = F.aggregate(
        F.transform("starts", lambda start, i: F.least(
            F.lit(min_words), F.coalesce(F.get("starts", i + 1) - start, F.lit(min_words)))),
        F.lit(0).cast("long"), lambda total, words: total + words)
    text = F.col("row").getField(text_column)
    # Only texts that hold a repetition go to Python.
    result = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id")).join(found, "id", "left").select(
        "row", cut(F.when(F.col("starts").isNotNull(), text), "starts").alias("cut_text"),
        F.coalesce(covered, F.lit(0)).alias("covered"))
    return result.select(
        *[(F.coalesce("cut_text", text) if c == text_column else F.col("row").getField(c)).alias(c)
          for c in docs.columns if c != "repeated_words"],
        F.col("covered").alias("repeated_words"))
