"""Language identification by naive Bayes over hashed character n-grams.

A language is described by how often each group of one to three letters
occurs in its texts, with the groups hashed to a fixed number of buckets.  A
text's score for a language is the log-probability of its groups, so scoring a
batch of texts is a sparse product of their groups with a small matrix that
every executor holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from latewatch.llm.array_sums import summed_arrays

UNKNOWN = "und"
BUCKETS = 1 << 16
NO_BUCKET = BUCKETS
LONGEST_GROUP = 3

_NOT_LETTERS = regex.compile(r"\P{L}+")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SHIFT, _SPACE = np.uint32(16), np.uint32(32)
# Characters handled at once: bounds memory whatever the length of a text.
_STRETCH = 1 << 20


def letter_groups(letters: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each group length, the bucket of the group that starts at each character.

    Spaces count as characters, so groups tell where words begin and end.  Two
    spaces lie between texts only; groups that hold both are in ``NO_BUCKET``.
    """
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed, between = np.zeros(len(codes), np.uint32), np.zeros(len(codes), bool)
    for length in range(1, LONGEST_GROUP + 1):
        if len(codes) < length:
            return
        mixed = (mixed[: len(codes) - length + 1] ^ codes[length - 1 :]) * _FACTORS[length - 1]
        mixed ^= mixed >> _SHIFT
        if length > 1:
            between = between[:-1] | ((codes[length - 2 : -1] == _SPACE) & (codes[length - 1 :] == _SPACE))
        yield np.where(between, np.uint32(NO_BUCKET), mixed & np.uint32(BUCKETS - 1))


def _stretches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
    """The letters of many texts joined, with the row and start of each piece."""
    rows, starts, pieces, size = [], [], [], 0
    for row, text in enumerate(texts):
        # One space before and one after, so no group reaches from one text into the next.
        letters = f" {_NOT_LETTERS.sub(' ', (text.as_py() or '').lower()).strip()} "
        if len(letters) < 3:
            continue
        for start in range(0, len(letters), _STRETCH):
            piece = letters[start : start + _STRETCH]
            rows.append(row)
            starts.append(size)
            pieces.append(piece)
            size += len(piece)
            if size >= _STRETCH:
                yield np.array(rows), np.array(starts), "".join(pieces)
                rows, starts, pieces, size = [], [], [], 0
    if rows:
        yield np.array(rows), np.array(starts), "".join(pieces)


@dataclass(frozen=True)
class LanguageModel:
    """Known languages, and per language the log-probability of each bucket (0 for ``NO_BUCKET``) and of itself."""

    languages: list[str]
    groups: np.ndarray
    priors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log-probabilities of the languages for each text; rows of texts without a letter are not a number."""
        found = np.full((len(texts), len(self.languages)), np.nan)
        for rows, starts, letters in _stretches(texts):
            found[rows] = np.where(np.isnan(found[rows]), self.priors, found[rows])
            for buckets in letter_groups(letters):
                at = np.minimum(starts, len(buckets) - 1)
                for language, weights in enumerate(self.groups):
                    np.add.at(found[:, language], rows, np.add.reduceat(weights[buckets], at, dtype=np.float64))
        return found


def learn_languages(labelled: DataFrame, *, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from all rows with a language and a text that holds a letter.

    Executors count groups per language; what reaches the driver is one row of
    ``BUCKETS`` counts for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            spoken = np.array(batch.column("language").to_pylist(), object)
            for language in dict.fromkeys(spoken):
                here = pa.array(np.flatnonzero(spoken == language))
                total = counts.setdefault(language, np.zeros(BUCKETS + 1))
                for rows, _, letters in _stretches(batch.column("text").take(here)):
                    total[BUCKETS] += len(np.unique(rows))
                    for buckets in letter_groups(letters):
                        total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
        for language, total in counts.items():
            yield pa.record_batch([pa.array([language]), pa.array([total], pa.list_(pa.float64()))], ["key", "values"])

    texts = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    counts = summed_arrays(texts.mapInArrow(count, "key string, values array<double>"))
    languages = sorted(language for language, total in counts.items() if total[BUCKETS])
    if not languages:
        return LanguageModel([], np.empty((0, BUCKETS + 1), np.float32), np.empty(0))
    table = np.array([counts[language] for language in languages])
    groups, texts_seen = table[:, :BUCKETS] + 0.5, table[:, BUCKETS]
    weights = np.zeros((len(languages), BUCKETS + 1), np.float32)
    weights[:, :BUCKETS] = np.log(groups / groups.sum(axis=1, keepdims=True))
    return LanguageModel(languages, weights, np.log(texts_seen / texts_seen.sum()))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For each row of ``docs``: its id, ``lang_pred`` (one of the model's languages) and ``score`` (its probability).

    A text that is null or has no letter gets ``und`` with score 0, and so do
    all texts if the model knows no language.  Of equally likely languages the
    first in the alphabet wins.  Texts are read whole; repeated rows get equal
    results; other columns are ignored, so their names can't clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores = known.scores(batch.column("text"))
            lettered = ~np.isnan(scores).any(axis=1) & bool(known.languages)
            languages, certain = np.full(len(scores), UNKNOWN, object), np.zeros(len(scores))
            if lettered.any():
                odds = np.exp(scores[lettered] - scores[lettered].max(axis=1, keepdims=True))
                languages[lettered] = np.array(known.languages, object)[odds.argmax(axis=1)]
                certain[lettered] = 1 / odds.sum(axis=1)
            yield pa.record_batch(
                [batch.column("id"), pa.array(languages, pa.string()), pa.array(certain)], ["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
