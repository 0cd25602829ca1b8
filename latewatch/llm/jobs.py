"""Jobs that run one operator over a corpus folder holding ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from latewatch.llm import (
    language_id,
    near_duplicates,
    page_text,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sequence_packing,
    source_mixing,
    vector_search,
    web_archive,
    whitening,
)
from latewatch.sources.storage import new_run_dir
from latewatch.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def good_documents(labels: DataFrame) -> DataFrame:
    """``doc_id, good``: whether a labelled document is of good quality and not toxic."""
    return labels.select("doc_id", F.expr("int(quality = 1 and coalesce(toxic, 0) = 0)").alias("good"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_main_text(corpus_table(spark, root, "pages"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as a stream in which small sources appear up to twice."""
    return source_mixing.mix_sources(corpus_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2048 words, no two near copies in one."""
    return sequence_packing.pack_sequences(corpus_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = corpus_table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict of the trained classifier for every document."""
    labels = good_documents(corpus_table(spark, root, "labels"))
    return quality_classifier.classify_quality(corpus_table(spark, root, "documents"), labels)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, and which one to keep."""
    return near_duplicates.near_duplicate_classes(corpus_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archive back, and list what each capture holds."""
    path = new_run_dir(spark, "web_archive")
    web_archive.write_archive(corpus_table(spark, root, "pages"), path)
    captures = web_archive.read_captures(spark, path, with_payload=False)
    stored_in_full = F.col("response.record_type") == "response"
    return captures.select(
        "page_id",
        F.when(stored_in_full, F.col("response.content_bytes")).otherwise(F.col("metadata.payload_bytes")).alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        F.col("metadata.first_page_id").alias("refers_to"), "url")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdicts for every document."""
    return quality_rules.filter_report(corpus_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, each shared passage left in one of them only."""
    return repeated_passages.drop_repeated_passages(corpus_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 8 leading principal components, one row for each component."""
    # Fixed-point numbers, 1024 to the unit.  Anything that isn't a number becomes null.
    fixed = F.transform("embedding", lambda c: F.when(
        F.abs(c) < whitening.LARGEST_ENTRY / 2048, F.floor(1024 * c.cast("double")) + 100_000))
    vectors = whitening.usable_vectors(corpus_table(spark, root, "embeddings").select("vec_id", fixed.alias("vector")))
    model = whitening.fit_whitening(vectors)
    error = whitening.whitening_error(vectors, model)
    return whitening.whiten(vectors, model).select(
        F.col("id").alias("vec_id"), F.expr("try_cast(deviation as long)").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias("explained"),
        F.lit(error).alias("identity_error"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.learn_languages(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
