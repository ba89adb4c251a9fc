"""Streaming progress records: parsing, de-duplication and per-run reports.

A progress event is the JSON a ``StreamingQueryListener`` (or
``StreamingQuery.recentProgress``) reports per trigger.  An empty trigger
reports the id of the next batch, so one batch id can appear twice in a run;
de-duplication prefers the event that processed input.  All steps are
partial aggregations keyed by (query, run, batch) or (query, run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquasentry.operators.latency import to_log_lines
from aquasentry.operators.ranks import with_totals_before

PROGRESS_SCHEMA = "struct<batchId: bigint, numInputRows: bigint, durationMs: map<string, bigint>>"


def progress_table(events: DataFrame) -> DataFrame:
    """One row per event: ``query_id, run_id, event_ts, batch_id, num_input_rows, trigger_ms``.

    ``trigger_ms`` is the total trigger execution time, -1 when not reported.
    """
    p = F.from_json(F.col("progress"), PROGRESS_SCHEMA)
    return events.select(
        "query_id",
        "run_id",
        "event_ts",
        p["batchId"].alias("batch_id"),
        p["numInputRows"].alias("num_input_rows"),
        F.coalesce(p["durationMs"]["triggerExecution"], F.lit(-1).cast("bigint")).alias("trigger_ms"),
    )


def dedup_progress(records: DataFrame) -> DataFrame:
    """One record per (query_id, run_id, batch_id).

    Preference: an event with input over one without, then the earliest
    ``event_ts``, then the smaller ``trigger_ms``; identical events are one.
    A single hash aggregate of ``min(struct(...))``, combined map-side.
    """
    pick = F.min(
        F.struct(
            F.when(F.col("num_input_rows") > 0, F.lit(0)).otherwise(F.lit(1)).alias("_no_input"),
            F.col("event_ts"),
            F.col("trigger_ms"),
            F.col("num_input_rows"),
        )
    ).alias("_pick")
    return records.groupBy("query_id", "run_id", "batch_id").agg(pick).select(
        "query_id", "run_id", F.col("_pick.event_ts").alias("event_ts"), "batch_id",
        F.col("_pick.num_input_rows").alias("num_input_rows"), F.col("_pick.trigger_ms").alias("trigger_ms"),
    )


def progress_log_lines(records: DataFrame) -> DataFrame:
    """``query_id, run_id, batch_id, line`` in the latency log format (``-1`` kept)."""
    return records.select("query_id", "run_id", "batch_id", to_log_lines(records).alias("line"))


def write_log_files(lines: DataFrame, path: str) -> None:
    """Write one text file per run (``query_id=.../run_id=.../part-*``), lines in batch order.

    ``path`` must not exist yet.  A run's records (one per micro-batch) go to
    one task so that the run is one file.
    """
    (
        lines.repartition("query_id", "run_id")
        .sortWithinPartitions("query_id", "run_id", "batch_id")
        .select("query_id", "run_id", "line")
        .write
        .partitionBy("query_id", "run_id")
        .text(path)
    )


def _processed(records: DataFrame) -> DataFrame:
    return records.where((F.col("num_input_rows") > 0) & (F.col("trigger_ms") != F.lit(-1)))


def progress_throughput(records: DataFrame) -> DataFrame:
    """Per (query_id, run_id): batches, input rows, total trigger ms and rows per second."""
    agg = _processed(records).groupBy("query_id", "run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("num_input_rows").alias("input_rows"),
        F.sum("trigger_ms").alias("trigger_ms"),
    )
    rate = F.when(F.col("trigger_ms") > 0, F.col("input_rows") * F.lit(1000.0) / F.col("trigger_ms"))
    return agg.withColumn("rows_per_second", rate)


def progress_latency_report(records: DataFrame) -> DataFrame:
    """Per (query_id, run_id) with events: kept batches and exact trigger-time statistics.

    Kept records processed input and reported a trigger time.
    """
    keep = (F.col("num_input_rows") > 0) & (F.col("trigger_ms") != F.lit(-1))
    v = F.when(keep, F.col("trigger_ms"))
    return records.withColumn("_keep", keep).groupBy("query_id", "run_id").agg(
        F.count(v).alias("batches"),
        F.avg(v).cast("double").alias("mean_ms"),
        F.percentile(v, F.lit(0.5)).cast("double").alias("median_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY CASE WHEN _keep THEN trigger_ms END)").cast("bigint").alias("p95_ms"),
        F.min(v).alias("min_ms"),
        F.max(v).alias("max_ms"),
    )


def monitored_batches(records: DataFrame) -> DataFrame:
    """Per run and batch that had input: ``run_id, batch_id, num_input_rows, trigger_ms``."""
    return dedup_progress(records).where(F.col("num_input_rows") > 0).select(
        "run_id", "batch_id", "num_input_rows", "trigger_ms"
    )




def downtime(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Stretches in which none of a query's runs was up, and how many messages came in them.

    A run is up from its first to its last event (``query_id``, ``run_id``,
    ``event_ts``).  ``waiting_messages`` counts the ``messages`` whose
    ``timestamp`` lies between ``down_from`` and ``down_to``, both left out.
    """
    runs = events.groupBy("query_id", "run_id").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    in_time = Window.partitionBy("query_id").orderBy("first", "last")
    up_until = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    gaps = runs.select("query_id", up_until.alias("down_from"), F.col("first").alias("down_to")).where("down_to > down_from")
    # Messages and ends of gaps on one line of time: what lies before an end is a rank, not a join.
    ends = gaps.select(F.explode(F.array(F.unix_micros("down_from") + 1, F.unix_micros("down_to"))).alias("at")).distinct()
    times = messages.groupBy(F.unix_micros("timestamp").alias("at")).agg(F.count("*").alias("messages")).unionByName(ends.withColumn("messages", F.lit(0).cast("long")))
    line = times.groupBy("at").agg(F.sum("messages").alias("messages"), F.count_if(F.col("messages") == 0).alias("ends"))
    ranked = with_totals_before(line.withColumn("line", F.lit(0)), "line", "at", ["messages"]).where("ends > 0").select("at", "messages_before")
    before = [ranked.select(F.col("at").alias(f"_{end}"), F.col("messages_before").alias(f"_before_{end}")) for end in ("from", "to")]
    found = gaps.withColumn("_from", F.unix_micros("down_from") + 1).withColumn("_to", F.unix_micros("down_to")).join(before[0], "_from").join(before[1], "_to")
    return found.select(
        "query_id", "down_from", "down_to", ((F.col("_to") - F.col("_from") + 1) / 1e6).alias("down_seconds"), (F.col("_before_to") - F.col("_before_from")).alias("waiting_messages")
    )


# Independent SQL (DuckDB dialect): progress events of ``query_progress`` as records.
PROGRESS_TABLE_SQL = """
SELECT query_id, run_id, CAST(event_ts AS TIMESTAMP) AS event_ts,
       CAST(json_extract(progress, '$.batchId') AS BIGINT) AS batch_id,
       CAST(json_extract(progress, '$.numInputRows') AS BIGINT) AS num_input_rows,
       coalesce(CAST(json_extract(progress, '$.durationMs.triggerExecution') AS BIGINT), -1) AS trigger_ms
FROM query_progress
"""

# Independent SQL (DuckDB dialect): one record per (query, run, batch), preferring events with input.
PROGRESS_DEDUP_SQL = f"""
SELECT query_id, run_id, event_ts, batch_id, num_input_rows, trigger_ms FROM (
  SELECT *, row_number() OVER (
    PARTITION BY query_id, run_id, batch_id
    ORDER BY CASE WHEN num_input_rows > 0 THEN 0 ELSE 1 END, event_ts, trigger_ms, num_input_rows) AS rn
  FROM ({PROGRESS_TABLE_SQL})
) WHERE rn = 1
"""

# Independent SQL (DuckDB dialect): rows per second per run.
PROGRESS_THROUGHPUT_SQL = f"""
SELECT query_id, run_id, count(*) AS batches, sum(num_input_rows)::BIGINT AS input_rows,
       sum(trigger_ms)::BIGINT AS trigger_ms,
       CASE WHEN sum(trigger_ms) > 0 THEN sum(num_input_rows) * 1000.0 / sum(trigger_ms) END::DOUBLE AS rows_per_second
FROM ({PROGRESS_DEDUP_SQL}) WHERE num_input_rows > 0 AND trigger_ms <> -1 GROUP BY query_id, run_id
"""

# Independent SQL (DuckDB dialect): per-run trigger-time statistics.
PROGRESS_LATENCY_REPORT_SQL = f"""
SELECT query_id, run_id,
       count(CASE WHEN k THEN trigger_ms END) AS batches,
       avg(CASE WHEN k THEN trigger_ms END)::DOUBLE AS mean_ms,
       quantile_cont(CASE WHEN k THEN trigger_ms END, 0.5)::DOUBLE AS median_ms,
       CAST(quantile_disc(CASE WHEN k THEN trigger_ms END, 0.95) AS BIGINT) AS p95_ms,
       min(CASE WHEN k THEN trigger_ms END) AS min_ms, max(CASE WHEN k THEN trigger_ms END) AS max_ms
FROM (SELECT *, num_input_rows > 0 AND trigger_ms <> -1 AS k FROM ({PROGRESS_DEDUP_SQL})) GROUP BY query_id, run_id
"""

# Independent SQL (DuckDB dialect): de-duplicated progress records as latency log lines.
PROGRESS_LOG_LINES_SQL = f"""
SELECT query_id, run_id, batch_id, 'Batch ID: ' || batch_id || ', Trigger Execution: ' || trigger_ms || ' ms' AS line
FROM ({PROGRESS_DEDUP_SQL})
"""
