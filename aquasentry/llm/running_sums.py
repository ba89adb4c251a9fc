"""Running sums over large groups.

A window over a group puts the whole group into one task.  Here each group is
cut into blocks; one task sorts one block, and what lies before a block comes
from the blocks' totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(df: DataFrame, group: list[str], block: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``block`` is a column, never null, that does not fall along ``order``;
    neither are the ``group`` columns null.  ``order`` decides within a block.
    """
    keys = [*group, block]
    blocks = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(blocks, keys)
        .withColumn(name, F.col(name) + F.col("_earlier"))
        .drop("_earlier")
    )
