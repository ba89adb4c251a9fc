"""Table-level jobs over a data folder: ingestion, parsing, audits, encodings,
splits and latency / progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquasentry.functions.columns import complete
from aquasentry.operators import audits, latency, progress
from aquasentry.operators.prepare import (
    assemble,
    binarize_label,
    drop_incomplete,
    encode_flags,
    fill_zero,
    features_array,
    split_keyed,
    split_random,
)
from aquasentry.plans.detector import MESSAGES, READINGS
from aquasentry.profiles import PLANT_ANALOGS, PLANT_FEATURES, PLANT_FLAG_INDEXES, SWAT_READINGS, WADI_READINGS
from aquasentry.session import run_dir
from aquasentry.sources import csv_landing
from aquasentry.sources.messages import TELEMETRY_TOPIC, decode, parse_messages
from aquasentry.sources.sinks import publish_telemetry, read_topics, write_messages
from aquasentry.sources.tables import query, read_table
from aquasentry.operators.verdicts import INVALID_TOPIC

CSV_LINES = "csv_lines"
PROGRESS = "query_progress"
LATENCY_LINES = "latency_log_lines"


# --- landed CSV -------------------------------------------------------------


def run_csv_scan_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed headerless plant CSV typed by position, one row per non-blank line."""
    return csv_landing.scan_plant_lines(read_table(spark, data_dir, CSV_LINES))


def run_csv_scan_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed process16 CSV typed by position, header line skipped unchecked."""
    return csv_landing.scan_process16_lines(read_table(spark, data_dir, CSV_LINES))


def run_csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed process16 file's header and whether it matches the profile."""
    return csv_landing.process16_headers(read_table(spark, data_dir, CSV_LINES))


def run_ingest_plant_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type well-formed plant lines into a table and quarantine the rest; returns the typed table."""
    work = run_dir(spark, "ingest_plant_csv")
    good, bad = csv_landing.ingest_plant_lines(read_table(spark, data_dir, CSV_LINES))
    good.write.parquet(f"{work}/plant")
    bad.write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/plant")


def run_ingest_process16_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load process16 files whose header matches, list the rejected files; returns the typed table."""
    work = run_dir(spark, "ingest_process16_csv")
    lines = read_table(spark, data_dir, CSV_LINES)
    csv_landing.process16_headers(lines).write.parquet(f"{work}/headers")
    typed, rejected = csv_landing.ingest_process16_lines(lines, spark.read.parquet(f"{work}/headers"))
    rejected.write.parquet(f"{work}/rejected_files")
    typed.write.parquet(f"{work}/process16")
    return spark.read.parquet(f"{work}/process16")


# --- messages ---------------------------------------------------------------


def run_decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message bytes decoded as UTF-8 text."""
    m = read_table(spark, data_dir, MESSAGES)
    return m.select("partition", "offset", decode(F.col("value")).alias("text"))


def run_flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages parsed under the plant schema, fields as top-level columns."""
    m = read_table(spark, data_dir, MESSAGES).select("partition", "offset", decode(F.col("value")).alias("text"))
    parsed = parse_messages(m, "text")
    return parsed.drop("text", "corrupt", "is_object")


def run_parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message parsed under the plant schema, with ``corrupt`` (not one JSON object, or a mistyped field)."""
    m = read_table(spark, data_dir, MESSAGES).select("partition", "offset", decode(F.col("value")).alias("text"))
    return parse_messages(m, "text").drop("text", "is_object")


def run_message_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per parse outcome: valid, empty, corrupt, missing_reading."""
    return audits.message_parse_audit(read_table(spark, data_dir, MESSAGES))


def run_invalid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of unscorable messages per partition and producer hour."""
    return audits.invalid_share(read_table(spark, data_dir, MESSAGES))


def run_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages produced earlier than a message before them in their partition, with the delay."""
    return audits.late_messages(read_table(spark, data_dir, MESSAGES))


def run_duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return audits.duplicate_payloads(read_table(spark, data_dir, MESSAGES))


def run_quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unscorable messages to the ``invalid`` topic and return them with their reason."""
    work = run_dir(spark, "quarantine")
    bad = audits.quarantine(read_table(spark, data_dir, MESSAGES))
    write_messages(bad.withColumn("topic", F.lit(INVALID_TOPIC)), "parquet", f"{work}/topics")
    return read_topics(spark, "parquet", f"{work}/topics", [INVALID_TOPIC]).select("partition", "offset", "reason", "text")


def run_publish_telemetry_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each reading as one JSON message to the telemetry topic; returns ``row_id, value``."""
    work = run_dir(spark, "publish")
    publish_telemetry(read_table(spark, data_dir, READINGS), TELEMETRY_TOPIC, "parquet", f"{work}/topics")
    return read_topics(spark, "parquet", f"{work}/topics", [TELEMETRY_TOPIC]).select("row_id", "value")


# --- readings: encodings, cleaning, splits ---------------------------------


def run_sql_view(spark: SparkSession, data_dir: str, view: str = "plant_telemetry") -> DataFrame:
    """Register the readings as a temporary view and select every row and column with SQL."""
    return query(read_table(spark, data_dir, READINGS), view, f"SELECT * FROM `{view}`")


def run_flag_encode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-time flag encoding of every reading."""
    return encode_flags(read_table(spark, data_dir, READINGS), mode="lenient").select("row_id", *PLANT_FLAG_INDEXES)


def run_flag_encode_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-time (exact ``true``) flag encoding of every reading."""
    return encode_flags(read_table(spark, data_dir, READINGS), mode="exact").select("row_id", *PLANT_FLAG_INDEXES)


def run_flag_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spellings on which the two encodings disagree, with row counts."""
    return audits.flag_encoding_audit(read_table(spark, data_dir, READINGS))


def run_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency ranks of each flag column's spellings."""
    return audits.flag_ranks(read_table(spark, data_dir, READINGS))


def run_label_binarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The process16 text label as a class index."""
    df = read_table(spark, data_dir, "process16_readings")
    return binarize_label(df, "label").select("row_id", "label", "label_index")


def run_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """WADI readings with null and NaN readings replaced by 0.0; the label is left as it is."""
    df = read_table(spark, data_dir, "wadi_readings")
    return fill_zero(df, WADI_READINGS).select("row_id", *WADI_READINGS, "Attack")


def run_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """SWaT rows with every reading present."""
    return drop_incomplete(read_table(spark, data_dir, "swat_readings"), SWAT_READINGS)


def run_sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health of every SWaT reading on normal rows: missing readings, mean and spread."""
    df = read_table(spark, data_dir, "swat_readings")
    return audits.sensor_profile(df, SWAT_READINGS, F.col("label").cast("double"))


# Independent SQL (DuckDB dialect) of the SWaT sensor profile.
SENSOR_PROFILE_SQL = audits.sensor_profile_sql("swat_readings", SWAT_READINGS, "label")


def run_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw label value in each readings table."""
    return audits.class_balance(
        {
            "plant": (read_table(spark, data_dir, READINGS), "label"),
            "process16": (read_table(spark, data_dir, "process16_readings"), "label"),
            "swat": (read_table(spark, data_dir, "swat_readings"), "label"),
            "wadi": (read_table(spark, data_dir, "wadi_readings"), "Attack"),
        }
    )


def run_assemble_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the 15 features of rows with complete analog readings; a NaN would fail the job."""
    df = encode_flags(read_table(spark, data_dir, READINGS)).where(complete(PLANT_ANALOGS))
    return features_array(assemble(df, PLANT_FEATURES, invalid="error")).select("row_id", "features")


def run_assemble_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the 15 features of every row, null readings as NaN."""
    df = encode_flags(read_table(spark, data_dir, READINGS))
    return features_array(assemble(df, PLANT_FEATURES, invalid="keep")).select("row_id", "features")


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 80/20 split of the readings."""
    return split_keyed(read_table(spark, data_dir, READINGS), "row_id", 0.8).select("row_id", "part")


def run_random_split_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split of the readings."""
    return split_random(read_table(spark, data_dir, READINGS), 0.2, 1234).select("row_id", "part")


# --- latency logs and progress ---------------------------------------------


def run_latency_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable latency log lines as batch id and trigger time."""
    return latency.scan_log_lines(read_table(spark, data_dir, LATENCY_LINES))


def run_latency_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm trigger-time statistics per latency log file."""
    return latency.latency_log_report(read_table(spark, data_dir, LATENCY_LINES))


def run_latency_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm trigger-time statistics per experiment configuration."""
    return latency.latency_by_config(read_table(spark, data_dir, LATENCY_LINES))


def run_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm trigger-time statistics pooled over all logs."""
    return latency.latency_summary(read_table(spark, data_dir, LATENCY_LINES))


def run_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of warm trigger times per log file."""
    return latency.latency_quantiles_approx(read_table(spark, data_dir, LATENCY_LINES))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.progress_table(read_table(spark, data_dir, PROGRESS))


def run_progress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming progress events as records."""
    return _records(spark, data_dir)


def run_progress_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One progress record per run and batch."""
    return progress.dedup_progress(_records(spark, data_dir))


def run_progress_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one latency log per run and return the lines."""
    work = run_dir(spark, "progress_log_lines")
    lines = progress.progress_log_lines(progress.dedup_progress(_records(spark, data_dir)))
    progress.write_log_files(lines, f"{work}/logs")
    return lines


def run_progress_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per second of the streaming detector per run."""
    return progress.progress_throughput(progress.dedup_progress(_records(spark, data_dir)))


def run_detector_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the streaming detector was down between runs, and the messages that waited for their verdict."""
    return progress.downtime(read_table(spark, data_dir, PROGRESS), read_table(spark, data_dir, MESSAGES))


def run_progress_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger-time statistics of the streaming detector per run."""
    return progress.progress_latency_report(progress.dedup_progress(_records(spark, data_dir)))
