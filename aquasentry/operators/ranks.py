"""Exact ranks and order statistics of very many values.

A rank is the number of values before a value.  Sorting a column for it in one
task ends at that task's disk; here the counts of equal values are sorted
across all tasks, each task adds up its own part, and the parts' totals, one
row each, supply what lies before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquasentry.session import run_dir


def value_counts(df: DataFrame, columns: Sequence[str], counts: dict[str, Column]) -> DataFrame:
    """How often each value occurs: ``reading`` (its place in ``columns``), ``value`` and, for each of ``counts``, the rows where it is true.

    Null and NaN are no values.
    """
    values = F.posexplode(F.array(*(F.col(c).cast("double") for c in columns))).alias("reading", "value")
    long = df.select(*(condition.alias(name) for name, condition in counts.items()), values)
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("reading", "value").agg(*(F.count_if(name).alias(name) for name in counts))


def with_totals_before(df: DataFrame, group: str, order: str, totals: Sequence[str]) -> DataFrame:
    """Add ``<total>_before`` for each of the ``totals``: its sum over the rows of the same ``group`` that come earlier in ``order``.

    ``group`` and ``order`` are numbers and never null; no two rows share both.
    The sorted rows are written once in the shared checkpoint folder.
    """
    before = [f"{t}_before" for t in totals]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sums = None, np.zeros(len(totals), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group).to_numpy()
            starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            columns = []
            for i, name in enumerate(totals):
                values = batch.column(name).to_numpy()
                running = np.cumsum(values) - values
                offset = -running[starts]
                if groups[0] == last:
                    offset[0] = sums[i]
                running += np.repeat(offset, np.diff(np.append(starts, len(groups))))
                sums[i] = running[-1] + values[-1]
                columns.append(pa.array(running))
            last = groups[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *before])

    longs = df.select("*", *(F.lit(0).cast("long").alias(b) for b in before)).schema
    placed = df.repartitionByRange(group, order).sortWithinPartitions(group, order).mapInArrow(add_up, longs).withColumn("_part", F.spark_partition_id())
    path = f"{run_dir(df.sparkSession, 'ranks')}/sorted"
    placed.write.parquet(path)
    placed = df.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(group, "_part").agg(*(F.sum(t).alias(t) for t in totals))
    parts = parts.select(group, "_part", *(F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"_{b}") for t, b in zip(totals, before)))
    return placed.join(parts, [group, "_part"]).withColumns({b: F.col(b) + F.col(f"_{b}") for b in before}).select(*df.columns, *before)


def order_statistics(counts: DataFrame, shares: Sequence[tuple[int, int]]) -> DataFrame:
    """Per ``reading`` the ceil(n * a / b)-th smallest of its n values for each (a, b) of ``shares``, as an array ``cuts``.

    ``counts`` has ``reading``, ``value`` and ``n``, how often it occurs.  A reading without values has no row.
    """
    ranked = with_totals_before(counts, "reading", "value", ["n"])
    total = counts.groupBy("reading").agg(F.sum("n").alias("_all"))
    reached = F.col("n_before") + F.col("n")
    cuts = [F.min(F.when(reached * b >= F.col("_all") * a, F.col("value"))) for a, b in shares]
    return ranked.join(F.broadcast(total), "reading").groupBy("reading").agg(F.array(*cuts).alias("cuts"))
