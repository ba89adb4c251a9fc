"""A hot group is spread over many tasks instead of landing in one."""

from pyspark.sql import functions as F

from aquasentry.operators import latency
from aquasentry.operators.sequence import LAST, value_before


def _hot_log(spark, n=200_000):
    # Made-up latency log: one file holds nearly every line, with a run restart every 5,000 lines.
    hot = spark.range(1, n + 1).select(
        F.lit("delays/run-hot_trigger5s_gap1000ms_n1000.log").alias("file_name"),
        F.col("id").alias("line_no"),
        F.format_string("Batch ID: %d, Trigger Execution: %d ms", F.col("id") % 5000, F.col("id") % 700 + 800).alias("line"),
    )
    cold = spark.createDataFrame(
        [("delays/run-cold_trigger5s_gap1000ms_n125.log", 1, "Batch ID: 0, Trigger Execution: 900 ms")],
        "file_name string, line_no bigint, line string",
    )
    return hot.unionByName(cold).repartition(8)


def test_hot_file_is_spread_over_tasks(spark):
    lines = _hot_log(spark)
    parsed = latency.parse_log_lines(lines)
    marked = value_before(parsed, ["file_name"], "line_no", "batch_id", LAST, block=10_000, out="prev")
    tasks = (
        marked.where(F.col("file_name").contains("hot"))
        .select(F.spark_partition_id().alias("pid"))
        .distinct()
        .count()
    )
    assert tasks > 1


def test_hot_file_report_is_exact(spark):
    lines = _hot_log(spark)
    rows = {r.file_name: r for r in latency.latency_log_report(lines).collect()}
    hot = rows["delays/run-hot_trigger5s_gap1000ms_n1000.log"]
    # Batch ids go 1..4999, 0..4999, ...: a run starts at line 1 and at every multiple of 5,000.
    assert hot.runs == 1 + 200_000 // 5000
    assert hot.n == 200_000 - hot.runs
    assert rows["delays/run-cold_trigger5s_gap1000ms_n125.log"].runs == 1
