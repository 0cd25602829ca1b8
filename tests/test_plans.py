"""Physical plan shape: narrow layers, one parse, top-k, pruned scans."""

from __future__ import annotations

from latewatch.operators.layers import bronze_layer, silver_layer, staging_from_silver
from latewatch.plans import marts
from latewatch.sources.tables import read_topic
from latewatch.plans.warehouse_models import warehouse_staging_view
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layers_parse_once_without_python(spark):
    topic = spark.read.parquet(data_root("sf0.01") + "/topic_messages.parquet")
    plan = plan_text(staging_from_silver(silver_layer(bronze_layer(topic))))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_messages_are_searched_for_nested_values_once(spark):
    plan = plan_text(bronze_layer(read_topic(spark, data_root("sf0.01"))))
    assert plan.count(" as string), [)") == 1


def test_reports_prune_topic_to_value_and_timestamp(spark):
    s = staging_from_silver(silver_layer(bronze_layer(read_topic(spark, data_root("sf0.01")))))
    plan = plan_text(marts.delay_by_route(s))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan or "ReadSchema: struct<value:binary>" in plan


def test_worst_stops_is_a_top_k(spark):
    plan = plan_text(marts.worst_stops(warehouse_staging_view(spark, data_root("sf0.01"))))
    assert "TakeOrderedAndProject" in plan
    assert "HashAggregate" in plan and "partial_" in plan


def test_route_mart_aggregates_partially_before_shuffle(spark):
    plan = plan_text(marts.delay_by_route(warehouse_staging_view(spark, data_root("sf0.01"))))
    assert "partial_sum" in plan and "partial_count" in plan
