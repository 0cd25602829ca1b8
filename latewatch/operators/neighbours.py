"""Ordered calculations over groups too large to be sorted in one task.

Rows are sorted within blocks of a group, such as the days of a collector.
What a block needs to know of those before it comes from one summary row for
each block, and only these are ordered across a whole group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def within_block(group: list[str], block: str, order: list[str]):
    """The window of a block's rows in order, up to the current one."""
    return Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_earlier_blocks(
    rows: DataFrame, group: list[str], block: str, summaries: dict[str, Column], carried: dict[str, Column]
) -> DataFrame:
    """Add to each row what is known of its group's earlier blocks.

    ``summaries`` are aggregates over the rows of one block; ``carried`` are
    aggregates over these summaries, taken over all earlier blocks and NULL
    where there is none.  NULL is a group like any other.
    """
    keys = [*group, block]
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys).agg(*[value.alias(name) for name, value in summaries.items()]).select(
        *[F.col(key).alias(f"_{key}") for key in keys], *[value.over(earlier).alias(name) for name, value in carried.items()])
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return rows.join(blocks, same).drop(*[f"_{key}" for key in keys])


def with_previous(rows: DataFrame, group: list[str], block: str, order: list[str], value: str) -> DataFrame:
    """Add ``previous``: the ``value`` (never NULL) of the row before in the group's ``order``, NULL for the first.

    ``block`` must rise with ``order``.
    """
    linked = with_earlier_blocks(
        rows, group, block, {"_last": F.max_by(value, F.struct(*order))}, {"_before": F.last("_last")})
    inside = F.lag(value).over(Window.partitionBy(*group, block).orderBy(*order))
    return linked.withColumn("previous", F.coalesce(inside, "_before")).drop("_before")
