"""Data audits: label balance, flag spellings, message parse outcomes and flag ranks.

Each audit is one scan with a map-side combined aggregate; wide tables are
turned long with ``stack`` before grouping, so the number of output rows is
bounded by distinct values, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquasentry.functions.columns import exact_flag, lenient_flag
from aquasentry.operators.sequence import MAX, value_before
from aquasentry.profiles import PLANT_FLAGS
from aquasentry.session import run_dir
from aquasentry.sources.messages import OUTCOMES, PARSED_MESSAGES_SQL, parsed_messages


def _long(df: DataFrame, cols: Sequence, name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot string columns into ``(column_name, value)`` rows."""
    return df.unpivot([], list(cols), name, value)


def label_counts(df: DataFrame, source: str, label: str) -> DataFrame:
    """Rows per raw label value of one table, the label as text (doubles as Spark prints them)."""
    return df.groupBy(F.col(label).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(source).alias("source"), "label", "rows"
    )


def class_balance(tables: dict) -> DataFrame:
    """Union of ``label_counts`` over ``{source: (DataFrame, label column)}``."""
    parts = [label_counts(df, source, label) for source, (df, label) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_encoding_audit(df: DataFrame, flags: Sequence = PLANT_FLAGS) -> DataFrame:
    """Flag spellings whose training (lenient) and serving (exact) encodings differ, with row counts."""
    long = _long(df.select(*flags), flags)
    differs = lenient_flag(F.col("value")) != exact_flag(F.col("value"))
    return long.where(differs).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def flag_ranks(df: DataFrame, flags: Sequence = PLANT_FLAGS) -> DataFrame:
    """Per flag column, distinct non-null values ranked by row count (commonest 0.0, ties by value).

    Spellings can be many, so a column is not ranked in one task: the counts
    are sorted across tasks and written as blocks, each block is ranked by
    itself, and the sizes of the blocks before it are added.
    """
    counts = (
        _long(df.select(*flags), flags)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    path = f"{run_dir(df.sparkSession, 'flag_ranks')}/counts"
    order = F.col("rows").desc(), F.col("value").asc()
    counts.repartitionByRange("column_name", *order).withColumn("_block", F.spark_partition_id()).write.parquet(path)
    blocks = df.sparkSession.read.parquet(path)
    before = Window.partitionBy("column_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.groupBy("column_name", "_block").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("column_name", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("column_name", "_block").orderBy(*order))
    ranked = blocks.withColumn("_inside", inside).join(offsets, ["column_name", "_block"])
    return ranked.select("column_name", "value", "rows", (F.col("_before") + F.col("_inside") - 1).cast("double").alias("rank"))


def message_parse_audit(messages: DataFrame) -> DataFrame:
    """Messages per parse outcome (valid, empty, corrupt, missing_reading), zero counts included."""
    counts = parsed_messages(messages).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    spark = messages.sparkSession
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("messages"), F.lit(0).cast("bigint")).alias("messages")
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be scored: ``partition, offset, reason, text``."""
    parsed = parsed_messages(messages).select("partition", "offset", F.col("outcome").alias("reason"), "text")
    # A filter on the outcome would be moved below the parse and repeat it; it stays above an explode.
    invalid = parsed.select("partition", "offset", "text", F.explode(F.array("reason")).alias("reason"))
    return invalid.where(F.col("reason") != F.lit("valid")).select("partition", "offset", "reason", "text")


def _lenient_sql(c: str) -> str:
    return f"CASE WHEN lower(trim({c}, chr(32) || chr(9) || chr(10) || chr(13))) IN ('t', 'true', 'y', 'yes', '1') THEN 1.0 ELSE 0.0 END"


_FLAGS_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS column_name, {f} AS value FROM plant_readings" for f in PLANT_FLAGS
)

# Independent SQL (DuckDB dialect): flag spellings whose lenient and exact encodings differ.
FLAG_ENCODING_AUDIT_SQL = f"""
SELECT column_name, value, count(*) AS rows FROM ({_FLAGS_LONG_SQL})
WHERE ({_lenient_sql('value')}) <> (CASE WHEN value = 'true' THEN 1.0 ELSE 0.0 END)
GROUP BY column_name, value
"""

# Independent SQL (DuckDB dialect): frequency ranks of flag spellings per column.
FLAG_RANKS_SQL = f"""
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS DOUBLE) AS rank
FROM (SELECT column_name, value, count(*) AS rows FROM ({_FLAGS_LONG_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2)
"""

# Independent SQL (DuckDB dialect): raw label counts of the four readings tables.
CLASS_BALANCE_SQL = """
SELECT 'plant' AS source, CAST(label AS VARCHAR) AS label, count(*) AS rows FROM plant_readings GROUP BY 2
UNION ALL SELECT 'process16', label, count(*) FROM process16_readings GROUP BY 2
UNION ALL SELECT 'swat', CAST(label AS VARCHAR), count(*) FROM swat_readings GROUP BY 2
UNION ALL SELECT 'wadi', CAST(Attack AS VARCHAR), count(*) FROM wadi_readings GROUP BY 2
"""


def invalid_share(messages: DataFrame) -> DataFrame:
    """Per message partition and producer hour: messages, invalid messages and their share.

    A producer or sensor that starts sending broken payloads shows up as a
    rising share in its partition.  One partial aggregate per (partition, hour).
    """
    hourly = messages.withColumn("hour", F.date_trunc("hour", F.col("timestamp")))
    parsed = parsed_messages(hourly, keep=("partition", "offset", "hour"))
    bad = F.col("outcome") != F.lit("valid")
    return (
        parsed.groupBy("partition", "hour")
        .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(bad, F.lit(1))).alias("invalid"))
        .withColumn("invalid_share", F.col("invalid") / F.col("messages"))
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once on a topic: copies, partitions they arrived on, first and last arrival.

    Payloads are compared by their SHA-256, so no payload is shuffled.
    Map-side partial counts send one row per distinct payload and task: a
    payload repeated very many times (a stuck producer) does not gather its
    copies in one place.  Empty payloads are no copies of each other.
    """
    payload = F.sha2("value", 256).alias("payload_sha256"), F.length("value").alias("bytes")
    hashed = messages.where(F.length("value") > 0).select("topic", "partition", "timestamp", *payload)
    groups = hashed.groupBy("topic", "payload_sha256", "bytes").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return groups.where(F.col("copies") > 1)


def late_messages(messages: DataFrame, block: int = 100_000) -> DataFrame:
    """Messages whose producer timestamp is earlier than a message before them in their topic partition.

    For each message, the latest timestamp among earlier offsets of the same
    (topic, partition) is found with a blocked running maximum, so a hot
    partition is spread over many tasks.  Returns ``topic, partition, offset,
    timestamp, latest_before, delay_ms`` for the late ones; the delay tells
    how large an event-time watermark must be to keep them.
    """
    base = messages.select("topic", "partition", "offset", "timestamp")
    with_max = value_before(base, ["topic", "partition"], "offset", "timestamp", MAX, block, out="latest_before")
    late = with_max.where(F.col("timestamp") < F.col("latest_before"))
    delay = (F.unix_micros(F.col("latest_before")) - F.unix_micros(F.col("timestamp"))) / F.lit(1000.0)
    return late.select("topic", "partition", "offset", "timestamp", "latest_before", delay.alias("delay_ms"))


# Independent SQL (DuckDB dialect): messages and unscorable messages per partition and producer hour.
INVALID_SHARE_SQL = f"""
SELECT m."partition", date_trunc('hour', CAST(m."timestamp" AS TIMESTAMP)) AS hour, count(*) AS messages,
       count(CASE WHEN p.outcome <> 'valid' THEN 1 END) AS invalid,
       count(CASE WHEN p.outcome <> 'valid' THEN 1 END) / count(*) AS invalid_share
FROM plant_messages m JOIN ({PARSED_MESSAGES_SQL}) p ON p."partition" = m."partition" AND p."offset" = m."offset"
GROUP BY 1, 2
"""

# Independent SQL (DuckDB dialect): payloads delivered more than once.
DUPLICATE_PAYLOADS_SQL = """
SELECT topic, sha256(value) AS payload_sha256, octet_length(value) AS bytes, count(*) AS copies,
       count(DISTINCT "partition") AS partitions,
       min(CAST("timestamp" AS TIMESTAMP)) AS first_seen, max(CAST("timestamp" AS TIMESTAMP)) AS last_seen
FROM plant_messages WHERE octet_length(value) > 0 GROUP BY topic, value HAVING count(*) > 1
"""

# Independent SQL (DuckDB dialect): messages produced before the latest earlier message of their partition.
LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", ts AS "timestamp", latest_before,
       (epoch_us(latest_before) - epoch_us(ts)) / 1000.0 AS delay_ms
FROM (
  SELECT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS ts,
         max(CAST("timestamp" AS TIMESTAMP)) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM plant_messages
) WHERE ts < latest_before
"""


def sensor_profile(df: DataFrame, readings: list, label: Column, time_col: str = "sampled_at") -> DataFrame:
    """Per day and reading, on normal rows: rows, missing readings, mean and standard deviation.

    A sensor that drifts, sticks or dies shows up here before the detector's
    quality moves.  All readings are aggregated in one pass grouped by day
    (a few aggregates per reading), and only the small per-day result is
    turned into one row per reading.
    """
    normal = df.where(label == F.lit(0.0)).withColumn("_day", F.to_date(F.col(time_col)))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(readings):
        x = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
        ]
    per_day = normal.groupBy("_day").agg(*aggs)
    stacked = ", ".join(f"'{c}', _n{i}, _m{i}, _s{i}" for i, c in enumerate(readings))
    long = per_day.selectExpr("_day AS day", "_rows AS rows", f"stack({len(readings)}, {stacked}) AS (reading, present, mean, stddev)")
    return long.select("day", "reading", "rows", (F.col("rows") - F.col("present")).alias("missing"), "mean", "stddev")


def sensor_profile_sql(table: str, readings: list, label: str) -> str:
    """Independent SQL (DuckDB dialect) of ``sensor_profile`` over ``table``."""
    return f"""
WITH n AS (
  SELECT CAST(CAST(sampled_at AS TIMESTAMP) AS DATE) AS day, {", ".join(readings)}
  FROM {table} WHERE CAST({label} AS DOUBLE) = 0.0
),
u AS (SELECT * FROM n UNPIVOT INCLUDE NULLS (v FOR reading IN ({", ".join(readings)})))
SELECT day, reading, count(*) AS rows,
       count(*) - count(CASE WHEN CAST(v AS VARCHAR) NOT IN ('nan', '-nan') THEN v END) AS missing,
       avg(CASE WHEN CAST(v AS VARCHAR) NOT IN ('nan', '-nan') THEN v END) AS mean,
       stddev_samp(CASE WHEN CAST(v AS VARCHAR) NOT IN ('nan', '-nan') THEN v END) AS stddev
FROM u GROUP BY day, reading
"""
