"""Micro-batch latency logs: parsing, run detection and summaries.

A log holds lines ``Batch ID: <n>, Trigger Execution: <m> ms``.  Within a
file, in line order, a run starts at the first usable line and whenever the
batch id does not increase.  Summaries leave out the first (cold) batch of
each run, empty triggers (``m < 10``) and missing values (``m = -1``).

Run detection needs each line's predecessor within its file.  A window over
a whole file would put one file, however large, in one task, so the lag is
computed in blocks of lines: a small per-block aggregate carries the last
batch id of earlier blocks to each block, and the window then runs per
(file, block).  Statistics are partial aggregates (the exact percentiles
keep one count per distinct value), so no step gathers a file's lines in
one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquasentry.functions.columns import trimmed
from aquasentry.operators.sequence import LAST, value_before

LINE_PATTERN = r"^Batch ID: ([0-9]+), Trigger Execution: (-?[0-9]+) ms$"
CONFIG_PATTERN = r"_trigger([0-9]+)s_gap([0-9]+)ms_n([0-9]+)"
BLOCK_LINES = 100_000
EMPTY_TRIGGER_MS = 10


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``batch_id`` and ``trigger_ms`` (both null when the line is not usable).

    A line is usable when, trimmed, it is exactly the latency format with a
    non-negative batch id and an integer trigger time (possibly -1).  Numbers
    too large for 64 bits make the line unusable instead of failing the job.
    """
    t = trimmed(F.col("line"))
    # An empty first group means the line does not match (a match always has digits there).
    raw = lines.select(
        "file_name",
        "line_no",
        F.regexp_extract(t, LINE_PATTERN, 1).alias("_b"),
        F.regexp_extract(t, LINE_PATTERN, 2).alias("_m"),
    )
    batch = F.when(F.col("_b") != F.lit(""), F.col("_b").try_cast("bigint"))
    trigger = F.when(F.col("_b") != F.lit(""), F.col("_m").try_cast("bigint"))
    both = batch.isNotNull() & trigger.isNotNull()
    return raw.select("file_name", "line_no", F.when(both, batch).alias("batch_id"), F.when(both, trigger).alias("trigger_ms"))


def scan_log_lines(lines: DataFrame) -> DataFrame:
    """Usable log lines as ``file_name, line_no, batch_id, trigger_ms``; other lines are left out."""
    return parse_log_lines(lines).where(F.col("batch_id").isNotNull())


def mark_runs(entries: DataFrame, group: str = "file_name", order: str = "line_no", value: str = "batch_id", block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``run_start``: true where ``value`` does not exceed the previous non-null ``value`` in ``group`` order.

    Entries with a null ``value`` are skipped (and never start a run); the
    first non-null entry of a group starts a run.  The look-back is blocked
    (``operators.sequence``) so one large file spreads over many tasks.
    """
    v = F.col(value)
    prev = value_before(entries, [group], order, value, LAST, block_lines, out="_prev")
    start = v.isNotNull() & (F.col("_prev").isNull() | (v <= F.col("_prev")))
    return prev.withColumn("run_start", F.coalesce(start, F.lit(False))).drop("_prev")


def kept(trigger_ms: Column, run_start: Column) -> Column:
    """Warm, non-empty, known trigger times."""
    return ~run_start & (trigger_ms >= F.lit(EMPTY_TRIGGER_MS)) & (trigger_ms != F.lit(-1))


def warm_entries(lines: DataFrame) -> DataFrame:
    """Every line with ``batch_id``, ``trigger_ms``, ``run_start`` and ``kept`` (false for unusable lines)."""
    marked = mark_runs(parse_log_lines(lines))
    return marked.withColumn("kept", F.coalesce(kept(F.col("trigger_ms"), F.col("run_start")), F.lit(False)))


def _stats(df: DataFrame, keys: list, extra: list | None = None) -> DataFrame:
    """Group ``df`` (with ``trigger_ms`` and ``kept``) by ``keys`` and compute the exact statistics."""
    v = F.when(F.col("kept"), F.col("trigger_ms"))
    aggs = list(extra or []) + [
        F.count(v).alias("n"),
        F.avg(v).cast("double").alias("mean_ms"),
        F.percentile(v, F.lit(0.5)).cast("double").alias("median_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY CASE WHEN kept THEN trigger_ms END)").cast("bigint").alias("p95_ms"),
        F.min(v).alias("min_ms"),
        F.max(v).alias("max_ms"),
    ]
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(*aggs)


def config_columns(file_name: Column) -> list:
    """trigger_s, gap_ms and messages parsed from ``_trigger<A>s_gap<B>ms_n<C>`` in a log's name."""
    def part(i: int) -> Column:
        s = F.regexp_extract(file_name, CONFIG_PATTERN, i)
        return F.when(s != F.lit(""), s.try_cast("int"))

    return [part(1).alias("trigger_s"), part(2).alias("gap_ms"), part(3).alias("messages")]


def latency_log_report(lines: DataFrame) -> DataFrame:
    """One row per log file: its configuration, runs, and warm trigger-time statistics."""
    df = warm_entries(lines)
    stats = _stats(df, ["file_name"], [F.count(F.when(F.col("run_start"), F.lit(1))).alias("runs")])
    return stats.select(
        "file_name", *config_columns(F.col("file_name")), "runs", "n", "mean_ms", "median_ms", "p95_ms", "min_ms", "max_ms"
    )


def latency_by_config(lines: DataFrame) -> DataFrame:
    """One row per experiment configuration (trigger, gap, message count) with pooled warm statistics."""
    df = warm_entries(lines).select("*", *config_columns(F.col("file_name")))
    return _stats(df, ["trigger_s", "gap_ms", "messages"], [F.count_distinct("file_name").alias("files")]).select(
        "trigger_s", "gap_ms", "messages", "files", "n", "mean_ms", "median_ms", "p95_ms", "min_ms", "max_ms"
    )


def latency_summary(lines: DataFrame) -> DataFrame:
    """One row pooling warm trigger times of all logs."""
    df = warm_entries(lines)
    return _stats(df, [], [F.count_distinct("file_name").alias("files")]).select(
        "files", "n", "mean_ms", "median_ms", "p95_ms", "min_ms", "max_ms"
    )


def latency_quantiles_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of warm trigger times per file, from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``n / accuracy``), so memory does not grow with the log size.
    """
    warm = warm_entries(lines).where("kept")
    q = F.percentile_approx("trigger_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        warm.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "file_name",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50_ms"),
            F.col("_q")[1].cast("bigint").alias("p95_ms"),
            F.col("_q")[2].cast("bigint").alias("p99_ms"),
        )
    )


def to_log_lines(df: DataFrame, batch_id: str = "batch_id", trigger_ms: str = "trigger_ms") -> Column:
    """The latency line ``Batch ID: N, Trigger Execution: M ms`` for each record."""
    return F.format_string("Batch ID: %d, Trigger Execution: %d ms", F.col(batch_id), F.col(trigger_ms))


# Independent SQL (DuckDB dialect) over ``latency_log_lines``: usable lines, runs and kept flags.
_WARM_LINES_SQL = r"""
WITH parsed AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_matches(trim(line, chr(32) || chr(9) || chr(10) || chr(13)), '^Batch ID: ([0-9]+), Trigger Execution: (-?[0-9]+) ms$')
              THEN CAST(regexp_extract(trim(line, chr(32) || chr(9) || chr(10) || chr(13)), '^Batch ID: ([0-9]+), Trigger Execution: (-?[0-9]+) ms$', 1) AS BIGINT) END AS batch_id,
         CASE WHEN regexp_matches(trim(line, chr(32) || chr(9) || chr(10) || chr(13)), '^Batch ID: ([0-9]+), Trigger Execution: (-?[0-9]+) ms$')
              THEN CAST(regexp_extract(trim(line, chr(32) || chr(9) || chr(10) || chr(13)), '^Batch ID: ([0-9]+), Trigger Execution: (-?[0-9]+) ms$', 2) AS BIGINT) END AS trigger_ms
  FROM latency_log_lines
), usable AS (
  SELECT *, lag(batch_id) OVER (PARTITION BY file_name ORDER BY line_no) AS prev
  FROM parsed WHERE batch_id IS NOT NULL
), marked AS (
  SELECT p.file_name, p.line_no, p.batch_id, p.trigger_ms,
         coalesce(u.prev IS NULL OR u.batch_id <= u.prev, FALSE) AND p.batch_id IS NOT NULL AS run_start
  FROM parsed p LEFT JOIN usable u ON p.file_name = u.file_name AND p.line_no = u.line_no
)
SELECT *, batch_id IS NOT NULL AND NOT run_start AND trigger_ms >= 10 AND trigger_ms <> -1 AS kept FROM marked
"""

_STATS_SQL = """
count(CASE WHEN kept THEN trigger_ms END) AS n,
avg(CASE WHEN kept THEN trigger_ms END)::DOUBLE AS mean_ms,
quantile_cont(CASE WHEN kept THEN trigger_ms END, 0.5)::DOUBLE AS median_ms,
CAST(quantile_disc(CASE WHEN kept THEN trigger_ms END, 0.95) AS BIGINT) AS p95_ms,
min(CASE WHEN kept THEN trigger_ms END) AS min_ms,
max(CASE WHEN kept THEN trigger_ms END) AS max_ms
"""

_CONFIG_SQL = """
CAST(nullif(regexp_extract(file_name, '_trigger([0-9]+)s_gap([0-9]+)ms_n([0-9]+)', 1), '') AS INTEGER) AS trigger_s,
CAST(nullif(regexp_extract(file_name, '_trigger([0-9]+)s_gap([0-9]+)ms_n([0-9]+)', 2), '') AS INTEGER) AS gap_ms,
CAST(nullif(regexp_extract(file_name, '_trigger([0-9]+)s_gap([0-9]+)ms_n([0-9]+)', 3), '') AS INTEGER) AS messages
"""

# Independent SQL (DuckDB dialect): usable latency lines.
LATENCY_LOG_SCAN_SQL = f"SELECT file_name, line_no, batch_id, trigger_ms FROM ({_WARM_LINES_SQL}) WHERE batch_id IS NOT NULL"

# Independent SQL (DuckDB dialect): per-file warm trigger-time report.
LATENCY_LOG_REPORT_SQL = f"""
SELECT file_name, {_CONFIG_SQL}, count(CASE WHEN run_start THEN 1 END) AS runs, {_STATS_SQL}
FROM ({_WARM_LINES_SQL}) GROUP BY file_name
"""

# Independent SQL (DuckDB dialect): per-configuration pooled report.
LATENCY_BY_CONFIG_SQL = f"""
SELECT trigger_s, gap_ms, messages, count(DISTINCT file_name) AS files, {_STATS_SQL}
FROM (SELECT *, {_CONFIG_SQL} FROM ({_WARM_LINES_SQL})) GROUP BY trigger_s, gap_ms, messages
"""

# Independent SQL (DuckDB dialect): one pooled summary row.
LATENCY_SUMMARY_SQL = f"SELECT count(DISTINCT file_name) AS files, {_STATS_SQL} FROM ({_WARM_LINES_SQL})"
