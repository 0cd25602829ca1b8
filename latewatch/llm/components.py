"""Connected components of a link table, as joins and aggregations over links only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from latewatch.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each linked node, named by its smallest node.

    ``links`` has columns ``a`` and ``b`` of one type, in any order and
    repeated or not.  Returns ``node, component`` for every node that has a
    link; an empty table gives an empty result.

    Alternates two steps until nothing changes: every larger neighbour of a
    node is re-linked to the node's smallest neighbour, then every smaller
    one is.  Each step keeps at most as many links as it got, so a hub with
    very many neighbours costs rows in proportion to its links.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .filter("high > low").distinct(),
        "links",
    )
    smallest_of_high = F.min("low").over(Window.partitionBy("high"))
    changing = not links.isEmpty()
    while changing:
        roots = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("root"))
        # Both the grouping and the window find their rows together in one shuffle by the larger node.
        upward = (
            links.join(roots, "low", "left")
            .select("high", F.coalesce("root", "low").alias("low"), F.col("root").isNotNull().alias("changed"))
            .repartition("high").groupBy("high", "low").agg(F.max("changed").alias("changed"))
        )
        links = stored(
            upward.withColumn("root", smallest_of_high).select(
                F.when(F.col("low") > F.col("root"), F.col("low")).otherwise(F.col("high")).alias("high"),
                F.col("root").alias("low"), (F.col("changed") | (F.col("low") > F.col("root"))).alias("changed")),
            "links",
        )
        changing = not links.filter("changed").isEmpty()
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return roots.union(links.select("low", "low")).distinct()
