"""Pack documents into training sequences of one length by conflict-constrained best fit.

Open sequences are ordered by the room they have left.  A document goes to
the tightest one that fits it and doesn't conflict: a sequence may not hold
two copies of one text, nor too many documents of one source.  Each sequence
carries its sources and copy clusters as bitmaps, so a conflict is one AND.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from latewatch.llm.near_duplicates import near_copy_groups
from latewatch.llm.words import word_hashes, words_of

_WORD = re.compile(r"[^ \t-\r]+")
_SOURCE_BITS = 1024
_CLUSTER_BITS = 65536
# Sequences handed to Spark in one batch.
SEQUENCES_AT_ONCE = 200


@dataclass
class Sequence:
    """An open sequence: its pieces, the words it has room for, and its bitmaps."""

    room: int
    source_limit: int
    pieces: list = field(default_factory=list)
    clusters: int = 0
    sources: list[int] = field(init=False)

    def __post_init__(self):
        self.sources = [0] * self.source_limit  # bitmap i: sources met more than i times

    def takes(self, source: int, cluster: int) -> bool:
        return not (self.clusters & cluster or self.sources[-1] & source)

    def add(self, piece: tuple, words: int, source: int, cluster: int) -> None:
        self.pieces.append(piece)
        self.room -= words
        self.clusters |= cluster
        for i, met in enumerate(self.sources):
            if not met & source:
                self.sources[i] |= source
                break


def pack(pieces: list[tuple], length: int, source_limit: int) -> list[Sequence]:
    """Best fit, longest pieces first.  A piece is ``(words, source, cluster, content)``."""
    packed: list[Sequence] = []
    by_room: list[tuple[int, int]] = []
    for words, source, cluster, content in sorted(pieces, key=lambda piece: -piece[0]):
        source_bit, cluster_bit = 1 << source % _SOURCE_BITS, 1 << cluster % _CLUSTER_BITS
        at = bisect_left(by_room, (words, -1))
        while at < len(by_room) and not packed[by_room[at][1]].takes(source_bit, cluster_bit):
            at += 1
        if at < len(by_room):
            _, number = by_room.pop(at)
        else:
            number = len(packed)
            packed.append(Sequence(length, source_limit))
        packed[number].add(content, words, source_bit, cluster_bit)
        if packed[number].room:
            insort(by_room, (packed[number].room, number))
    return packed


def _pieces(key, text: str, source: int, cluster: int, length: int) -> Iterator[tuple]:
    """A document in pieces of at most ``length`` words."""
    words = len(words_of(text))
    if words <= length:
        yield words, source, cluster, (key, 0, words, text)
    else:
        starts = [match.start() for match in _WORD.finditer(text)] + [len(text)]
        for first in range(0, words, length):
            last = min(first + length, words)
            yield last - first, source, cluster, (key, first, last - first, text[starts[first] : starts[last]])


def _pack_unit(docs: list[tuple], first_number: int, length: int, source_limit: int) -> list[dict]:
    """Pack documents ``(id, text, source, cluster)``; without clusters, near copies are found here."""
    clusters = [doc[3] for doc in docs] if docs[0][3] is not None else near_copy_groups([doc[1] for doc in docs]).tolist()
    pieces = [piece for doc, cluster in zip(docs, clusters, strict=True) for piece in _pieces(*doc[:3], cluster, length)]
    return [{
        "sequence_id": first_number + number,
        "n_words": length - sequence.room,
        "doc_ids": [piece[0] for piece in sequence.pieces],
        "pieces": [dict(zip(("doc_id", "first_word", "n_words", "text"), piece, strict=True)) for piece in sequence.pieces],
    } for number, sequence in enumerate(pack(pieces, length, source_limit))]


@word_hashes.emptied_after
def _pack_partition(
    batches: Iterator[pa.RecordBatch], length: int, source_limit: int, docs_at_once: int, words_at_once: int
) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 40
    waiting, words, schema = [], 0, None

    def packed() -> Iterator[pa.RecordBatch]:
        nonlocal waiting, words, number
        sequences = _pack_unit(waiting, number, length, source_limit) if waiting else []
        waiting, words, number = [], 0, number + len(sequences)
        for start in range(0, len(sequences), SEQUENCES_AT_ONCE):
            yield pa.RecordBatch.from_pylist(sequences[start : start + SEQUENCES_AT_ONCE], schema)

    for batch in batches:
        key = batch.schema.field("id").type
        piece = pa.struct([("doc_id", key), ("first_word", pa.int64()), ("n_words", pa.int64()), ("text", pa.string())])
        schema = pa.schema([
            ("sequence_id", pa.int64()), ("n_words", pa.int64()), ("doc_ids", pa.list_(key)), ("pieces", pa.list_(piece))])
        for row in zip(*batch.columns, strict=True):
            doc = tuple(value.as_py() for value in row)
            found = len(words_of(doc[1]))
            if found:
                waiting.append(doc)
                words += found
            if len(waiting) >= docs_at_once or words >= words_at_once:
                yield from packed()
    yield from packed()


def pack_sequences(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    cluster_column: str | None = None, length: int = 2048, source_limit: int = 4,
    docs_at_once: int = 5_000, words_at_once: int = 2_000_000,
) -> DataFrame:
    """One row per sequence of at most ``length`` words: ``sequence_id, n_words, doc_ids, pieces``.

    A piece is ``doc_id, first_word, n_words, text``; together the pieces of
    a document are its whole text.  Longer documents are cut every ``length``
    words.  Two pieces conflict if they share a value of ``cluster_column``.
    Without one, they do if their documents are near copies or joined by a chain
    of these; only documents packed together can meet in a sequence, so near
    copies are looked for among them.  A sequence holds at
    most ``source_limit`` pieces of one source.  Bitmaps may mistake two
    sources or clusters for one, which costs room but breaks no rule.

    Every partition is packed where it lies, in units of bounded size, with
    no shuffle; rows should come in mixed order.  Null, empty and white-space
    texts have nothing to pack.  A null source counts as one source.
    """
    cluster = F.xxhash64(cluster_column) if cluster_column else F.lit(None).cast("long")
    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.xxhash64(source_column).alias("source"), cluster.alias("cluster"),
    ).mapInArrow(
        lambda batches: _pack_partition(batches, length, source_limit, docs_at_once, words_at_once),
        f"sequence_id long, n_words long, doc_ids array<{kind}>, "
        f"pieces array<struct<doc_id: {kind}, first_word: long, n_words: long, text: string>>")
