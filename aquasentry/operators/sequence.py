"""Ordered look-backs that stay distributed when one group is very large.

"The previous value in this file" or "the latest timestamp so far in this
partition" is usually a window partitioned by the group, which sends a
whole group to one task.  Here the ordering key is cut into blocks: a small
per-block aggregate (one row per block) carries the summary of all earlier
blocks into each block, and the window then runs per (group, block).  A hot
group therefore spreads over as many tasks as it has blocks, and the only
data-sized shuffle is the one keyed by (group, block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST, MAX, SUM = "last", "max", "sum"


def value_before(
    df: DataFrame,
    group: Sequence,
    order: str,
    value: str,
    how: str = LAST,
    block: int = 100_000,
    out: str = "before",
) -> DataFrame:
    """Add ``out``: over the rows of the same group that come earlier in ``order``,
    the last non-null ``value`` (``how="last"``), the largest one (``how="max"``)
    or the sum (``how="sum"``, 0 when there is none).

    ``order`` must be an integral column (a line number or an offset); ties
    in ``order`` are not allowed within a group.
    """
    group = list(group)
    v = F.col(value)
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    if how == LAST:
        summary = F.max_by(v, F.when(v.isNotNull(), F.col(order)))
    elif how == MAX:
        summary = F.max(v)
    elif how == SUM:
        summary = F.sum(v)
    else:
        raise ValueError(f"unknown look-back {how!r}")
    per_block = blocked.groupBy(*group, "_block").agg(summary.alias("_summary"))
    earlier_blocks = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry_value: Column
    if how == LAST:
        carry_value = F.last("_summary", ignorenulls=True).over(earlier_blocks)
    elif how == MAX:
        carry_value = F.max("_summary").over(earlier_blocks)
    else:
        carry_value = F.sum("_summary").over(earlier_blocks)
    carry = per_block.select(*group, "_block", carry_value.alias("_carry"))
    joined = blocked.join(carry, [*group, "_block"], "left")
    earlier_rows = Window.partitionBy(*group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    if how == LAST:
        within = F.last(v, ignorenulls=True).over(earlier_rows)
        result = F.coalesce(within, F.col("_carry"))
    elif how == MAX:
        within = F.max(v).over(earlier_rows)
        result = F.greatest(within, F.col("_carry"))
    else:
        within = F.sum(v).over(earlier_rows)
        result = F.coalesce(within, F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.withColumn(out, result).drop("_block", "_carry")
