"""Publishing tables: replace on success, keep the previous version on failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from latewatch.sources.storage import publish_table, work_dir


def test_publish_replaces_and_survives_a_failed_rebuild(spark):
    first = publish_table(spark.range(5).withColumn("cat", F.col("id") % 2), "storage_test_table", partition_by=["cat"])
    assert first.columns == ["id", "cat"] and first.count() == 5
    publish_table(spark.range(3).withColumn("cat", F.col("id") % 2), "storage_test_table", partition_by=["cat"])
    assert spark.table("storage_test_table").count() == 3
    failing = spark.range(3).withColumn("cat", F.col("id") % 2).withColumn("boom", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        publish_table(failing, "storage_test_table")
    assert spark.table("storage_test_table").count() == 3


def test_work_dir_comes_from_the_session(spark):
    assert work_dir(spark).startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))


def test_a_table_of_the_same_columns_is_switched_without_being_dropped(spark):
    publish_table(spark.range(3), "switched_table")
    dropped = []
    original = type(spark).sql
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark), "sql", lambda self, text: (dropped.append("DROP" in text), original(self, text))[1])
        assert publish_table(spark.range(5), "switched_table").count() == 5
    assert dropped and not any(dropped)
    assert original(spark, "SELECT count(*) FROM switched_table").first()[0] == 5
    assert publish_table(spark.range(2).selectExpr("id", "1 AS more"), "switched_table").columns == ["id", "more"]
