"""Document quality by co-training two views: what a text says, and what it looks like.

The content view sees which words and word beginnings occur; the page view
sees language, source, length and character statistics, but no words.  In
each round both are fitted, and each hands its most confident verdicts on
unlabelled documents to the other as labels.  A small model over both
scores, fitted on labelled documents that neither view was trained on,
calibrates and combines them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from latewatch.llm.stored import stored
from latewatch.llm.words import WordCache

WORD_FEATURES = 1 << 20
TELLING_FEATURES = 3_000
_CONTENT_SIZE = 1 << 14
_BEGINNING = 4
_MOST_CACHED = 150_000
#: Documents measured at a time, so that a task holds few texts beside the batch it was given.
_MEASURED_TOGETHER = 1_000
_STRIPPED = ".,;:!?\"'()[]*#$%&|"
_CHARACTERS = [b" \n\t", bytes(range(65, 91)), b"0123456789", b".,;:", b"!?#*$%&|<>{}=_/\\", b"\n"]


def _word_features(word: str) -> int:
    """Feature numbers of a word, of itself and of its beginning, as one number: that takes least memory."""
    bare = word.strip(_STRIPPED)
    return (
        xxhash.xxh32_intdigest(bare.encode()) % WORD_FEATURES * WORD_FEATURES
        + xxhash.xxh32_intdigest(b"^" + bare[:_BEGINNING].encode()) % WORD_FEATURES)


_features = WordCache(_word_features, most=_MOST_CACHED)


def content_features(text: str) -> np.ndarray:
    """Sorted distinct features of the words in a text, letter case ignored."""
    words = set(text.lower().split())
    found = np.fromiter(map(_features.__getitem__, words), np.int64, len(words))
    return np.unique(np.concatenate([found // WORD_FEATURES, found % WORD_FEATURES]).astype(np.int32))


def page_features(text: str) -> list[float]:
    """Length, character shares and variety of words; squares let a linear model single out a middle range."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [counts[list(group)].sum() / max(1, len(data)) for group in _CHARACTERS]
    words = text.split()
    values = [np.log1p(len(data)) / 10, len(set(words)) / max(1, len(words)), *shares]
    return [float(value) for value in values] + [float(value * value) for value in values]


@_features.emptied_after
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many good and other documents of a partition have each feature."""
    counts = np.zeros((2, WORD_FEATURES), np.int64)
    for batch in batches:
        for text, good in zip(batch.column("text"), batch.column("good"), strict=True):
            counts[int(good.as_py()), content_features(text.as_py() or "")] += 1
    found = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [pa.array(found.astype(np.int32)), pa.array(counts[1, found]), pa.array(counts[0, found])],
        ["feature", "in_good", "in_other"])


def _binary_vectors(places: list[np.ndarray], size: int) -> pa.Array:
    """Sparse vectors with a 1 at each of ``places``, as the fields of Spark's vector type."""
    offsets = np.append(0, np.cumsum([len(found) for found in places])).astype(np.int32)
    indices = np.concatenate(places).astype(np.int32)
    return pa.StructArray.from_arrays([
        pa.array(np.zeros(len(places), np.int8)), pa.array(np.full(len(places), size, np.int32)),
        pa.ListArray.from_arrays(offsets, indices), pa.ListArray.from_arrays(offsets, np.ones(len(indices))),
    ], ["type", "size", "indices", "values"])


@_features.emptied_after
def _measure(batches: Iterator[pa.RecordBatch], telling: np.ndarray) -> Iterator[pa.RecordBatch]:
    place = np.full(WORD_FEATURES, -1, np.int32)
    place[telling[0]] = telling[1]
    for batch in (given.slice(at, _MEASURED_TOGETHER) for given in batches for at in range(0, given.num_rows, _MEASURED_TOGETHER)):
        texts = [text.as_py() or "" for text in batch.column("text")]
        places = [np.unique(place[content_features(text)]) for text in texts]
        content = _binary_vectors([found[found >= 0] for found in places], _CONTENT_SIZE)
        kept = batch.drop_columns(["text"])
        yield pa.record_batch(
            [*kept.columns, content, pa.array(map(page_features, texts), pa.list_(pa.float64()))],
            [*kept.schema.names, "content", "measures"])


def _views(docs: DataFrame, telling: np.ndarray) -> DataFrame:
    """``docs`` with the feature vectors ``content`` and ``page`` in place of ``text, lang, source``."""
    schema = StructType(docs.drop("text").schema.fields).add("content", VectorUDT()).add("measures", ArrayType(DoubleType()))
    rows = docs.mapInArrow(lambda batches: _measure(batches, telling), schema)
    rows = rows.fillna("?", ["lang", "source"]).withColumn("measures", array_to_vector("measures"))
    rows = FeatureHasher(numFeatures=1024, inputCols=["lang", "source"], outputCol="origin").transform(rows)
    # Without the hint, the assembler runs a job of its own to find the length.
    rows = VectorSizeHint(inputCol="measures", size=len(page_features("")), handleInvalid="optimistic").transform(rows)
    return VectorAssembler(inputCols=["origin", "measures"], outputCol="page").transform(rows).drop(
        "measures", "origin", "lang", "source")


def _scored(rows: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    """``rows`` with the log-odds of a good document as column ``name``."""
    odds = F.get(vector_to_array("rawPrediction"), F.lit(1))
    return model.transform(rows).withColumn(name, odds).drop("rawPrediction", "probability", "prediction")


def _both(rows: DataFrame, content: LogisticRegressionModel, page: LogisticRegressionModel) -> DataFrame:
    rows = _scored(_scored(rows, content, "by_content"), page, "by_page").drop("content", "page")
    return VectorAssembler(inputCols=["by_content", "by_page"], outputCol="views").transform(rows)


@dataclass(frozen=True)
class QualityModel:
    """The telling word features with their places, the fitted views, and the model that combines their scores."""

    telling: np.ndarray
    content: LogisticRegressionModel
    page: LogisticRegressionModel
    combined: LogisticRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """``id`` and ``score`` (probability of a good document) for each row of ``id, text, lang, source``."""
        return self.score_views(_views(docs, self.telling))

    def score_views(self, rows: DataFrame) -> DataFrame:
        """The same for documents that are measured already: rows of ``id, content, page``."""
        views = _both(rows.select("id", "content", "page"), self.content, self.page)
        return self.combined.transform(views).select("id", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))


def _telling_features(labelled: DataFrame) -> np.ndarray:
    """The word features whose frequency differs most between good and other documents, in standard errors.

    Two rows: the features' numbers, and their places in the content view.
    """
    numbers = {row.good: row["count"] for row in labelled.groupBy("good").count().collect()}
    if len(numbers) < 2:
        raise ValueError("labelled documents of both kinds are needed")
    good, other = F.lit(numbers[1.0]), F.lit(numbers[0.0])
    counts = labelled.select("text", "good").mapInArrow(_count, "feature int, in_good long, in_other long").groupBy(
        "feature").agg(F.sum("in_good").alias("in_good"), F.sum("in_other").alias("in_other"))
    overall = (F.col("in_good") + F.col("in_other") + 1) / (good + other + 2)
    error = F.sqrt(overall * (1 - overall) * (1 / good + 1 / other))
    difference = F.abs(F.col("in_good") / good - F.col("in_other") / other) / error
    best = counts.orderBy(F.desc(difference), "feature").limit(TELLING_FEATURES).select("feature", F.array("feature").alias("terms"))
    placed = HashingTF(numFeatures=_CONTENT_SIZE, inputCol="terms", outputCol="place").transform(best).select("feature", "place")
    return np.array([(row.feature, row.place.indices[0]) for row in placed.collect()], np.int64).reshape(-1, 2).T


def _columns(docs: DataFrame, id_column: str) -> DataFrame:
    """The columns the features need; a missing one counts as null."""
    return docs.select(F.col(id_column).alias("id"), *[
        (F.col(name) if name in docs.columns else F.lit(None)).cast("string").alias(name) for name in ("text", "lang", "source")])


def fit_quality_model(docs: DataFrame, labels: DataFrame, **fitting) -> QualityModel:
    """The model of ``fit_and_measure``, for scoring other documents."""
    return fit_and_measure(docs, labels, **fitting)[0]


def fit_and_measure(
    docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", training_rows: int = 20_000,
    rounds: int = 2, confidence: float = 0.97,
) -> tuple[QualityModel, DataFrame]:
    """Fit on a sample of labelled documents (``labels``: id and ``good``, 0 or 1) and all other documents.

    About ``training_rows`` labels are used, chosen by a hash of the id; their
    ids are broadcast, no text is.  Every other document is scored in each
    round, and every confident verdict is learnt from; together these weigh
    no more than ``training_rows`` documents, so that they can't outvote the
    labels.  Labels with a null id or value are not used.  Raises an error if
    the labelled documents are not of both kinds.

    Also returns what was measured of every row of ``docs``, so that scoring
    them needn't read the texts again.
    """
    known = labels.filter(F.col(id_column).isNotNull() & F.col("good").isNotNull()).select(
        F.col(id_column).alias("id"), F.col("good").cast("double").alias("good"))
    documents = _columns(docs, id_column)
    share = training_rows / max(1, known.count())
    sample = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    chosen = stored(sample.groupBy("id").agg(F.min("good").alias("good")), "training_ids")
    documents = documents.join(F.broadcast(chosen), "id", "left")
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "id"), F.lit(4)) == 0

    telling = _telling_features(documents.filter(F.col("good").isNotNull() & ~held_out))
    measured = stored(_views(documents, telling), "training_rows")
    weight = min(1.0, training_rows / max(1, measured.filter("good is null").count()))
    rows = measured.withColumn("weight", F.when(F.col("good").isNull(), weight).otherwise(1.0))
    training, unlabelled = rows.filter(F.col("good").isNotNull() & ~held_out), rows.filter("good is null").drop("good")

    def fitted(features: str, rows: DataFrame, strength: float) -> LogisticRegressionModel:
        return LogisticRegression(
            featuresCol=features, labelCol="good", weightCol="weight", regParam=strength, maxIter=15, standardization=False).fit(rows)

    def verdicts(model: LogisticRegressionModel) -> DataFrame:
        limit = float(np.log(confidence / (1 - confidence)))
        scored = _scored(unlabelled, model, "verdict").filter(F.abs("verdict") > limit)
        return scored.withColumn("good", (F.col("verdict") > 0).cast("double")).drop("verdict")

    for_content = for_page = training
    for _ in range(rounds):
        content, page = fitted("content", for_content, 0.0003), fitted("page", for_page, 0.0001)
        for_content, for_page = training.unionByName(verdicts(page)), training.unionByName(verdicts(content))
    content, page = fitted("content", for_content, 0.0003), fitted("page", for_page, 0.0001)
    combined = fitted("views", _both(rows.filter(F.col("good").isNotNull() & held_out), content, page), 0.0)
    return QualityModel(telling, content, page, combined), measured


def classify_quality(
    docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", least_score: float = 0.5, **fitting
) -> DataFrame:
    """``id, score, kept`` for every row of ``docs``, by a model fitted on ``labels``.

    ``labels`` has the id and ``good``.  Texts are read whole.  Null and
    empty texts are scored by their other columns; ``lang`` and ``source``
    may be missing or null.  Repeated rows get equal results, and an empty
    table gives an empty one.
    """
    if docs.isEmpty():
        return docs.select(id_column, F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    model, measured = fit_and_measure(docs, labels, id_column=id_column, **fitting)
    return model.score_views(measured).select(
        F.col("id").alias(id_column), "score", (F.col("score") >= least_score).alias("kept"))
