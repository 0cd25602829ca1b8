"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from latewatch.llm.jobs import corpus_table, good_documents
from latewatch.llm.near_duplicates import near_duplicate_classes
from latewatch.llm.quality_classifier import classify_quality
from latewatch.llm.repeated_passages import drop_repeated_passages
from latewatch.llm.sequence_packing import pack_sequences
from latewatch.llm.source_mixing import mix_sources
from latewatch.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't reject; those without an id stay."""
    verdicts = classify_quality(docs, good_documents(corpus_table(spark, sf_dir, "labels")))
    return docs.join(verdicts.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    classes = near_duplicate_classes(docs)
    return docs.join(classes.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without a word go."""
    cut = drop_repeated_passages(docs).filter(r"repeated_words = 0 or text rlike '[^ \\t-\\r]'")
    return cut.withColumn("n_chars", F.when(F.col("repeated_words") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(
        *docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, small sources repeated up to twice."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 words.  Near copies are gone by now; repeats that the mix made are kept apart."""
    return pack_sequences(docs, cluster_column="text")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each reads what the one before has stored."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
