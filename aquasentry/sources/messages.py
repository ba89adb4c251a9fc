"""Telemetry messages: reading a topic, decoding and parsing payloads.

A message is a row ``(topic, partition, offset, timestamp, timestampType, key,
value)`` as a Kafka source delivers it; ``(topic, partition, offset)``
identifies it.  The same functions serve a batch read of retained history and a
streaming subscription, so live and backfilled verdicts are computed by one
plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquasentry.profiles import PLANT_ANALOGS, PLANT_COLUMNS, PLANT_FLAGS, plant_schema

TELEMETRY_TOPIC = "plant.telemetry.v1"

# The record layout of a message source (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"

# Reasons a message cannot be scored, in the order they are tested.
EMPTY, CORRUPT, MISSING_READING, VALID = "empty", "corrupt", "missing_reading", "valid"
OUTCOMES = [VALID, EMPTY, CORRUPT, MISSING_READING]


def read_messages(spark: SparkSession, fmt: str, path: str | None = None, stream: bool = False, **options) -> DataFrame:
    """Subscribe to (``stream=True``) or read a message source.

    ``fmt`` is ``"kafka"`` for a broker (pass ``subscribe``,
    ``kafka.bootstrap.servers``, ``startingOffsets``, ``failOnDataLoss``,
    ``maxOffsetsPerTrigger`` ... as options) or a file format such as
    ``"parquet"`` for a folder of landed messages (``maxFilesPerTrigger``
    bounds a micro-batch).  Source options always go to the reader.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*[f.name for f in MESSAGE_SCHEMA.fields])


def decode(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# The text is parsed as the first of two array elements.  The second holds a hash of the text, so
# whatever the text closes or opens by itself, the array has both only if the text is one value.
_ENTRY = T.StructType([*plant_schema().fields, T.StructField("_hash", T.LongType())])
_PARSE_SCHEMA = T.StructType([T.StructField("r", T.ArrayType(_ENTRY)), T.StructField(CORRUPT_COLUMN, T.StringType())])
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def parse_messages(df: DataFrame, text_col: str = "text", keep: tuple = ("partition", "offset")) -> DataFrame:
    """Parse each text as one JSON object under the 17-field plant schema.

    Keys match case-sensitively.  A missing key, JSON null, a quoted number or
    any non-number gives null for a double field; JSON ``true``/``false`` for a
    string field gives the text ``true``/``false``.  Adds ``corrupt`` (the text
    is not one JSON object, or a field had the wrong JSON type) and
    ``is_object`` (the text is one JSON object).  A null or empty text gives
    all fields null, ``corrupt`` false.  Each text is parsed once.
    """
    text = F.col(text_col)
    whole = F.concat(F.lit('{"r":['), text, F.lit(',{"_hash":'), F.xxhash64(text), F.lit("}]}"))
    parsed = F.from_json(F.when(F.length(text) > 0, whole), _PARSE_SCHEMA, _JSON_OPTIONS)
    staged = df.select(*[F.col(k) for k in keep], text.alias("_text"), parsed.alias("_rec"))
    one_value = (F.size("_rec.r") == 2) & (F.get("_rec.r", F.lit(1))["_hash"] == F.xxhash64("_text"))
    staged = staged.select(
        *keep, "_text", F.when(one_value, F.get("_rec.r", F.lit(0))).alias("_row"),
        F.col("_rec").isNotNull().alias("_parsed"), F.col(f"_rec.{CORRUPT_COLUMN}").isNotNull().alias("_bad_field"),
    )
    is_object = F.col("_row").isNotNull()
    corrupt = F.col("_parsed") & (F.col("_bad_field") | ~is_object)
    cols = [F.col(k) for k in keep] + [F.col("_text").alias(text_col)]
    cols += [F.col(f"_row.{c}").alias(c) for c in PLANT_COLUMNS]
    cols += [corrupt.alias("corrupt"), is_object.alias("is_object")]
    return staged.select(*cols)


def message_outcome(text: Column, is_object: Column) -> Column:
    """Why a parsed message cannot be scored, or ``valid``.

    First match wins: ``empty`` (null or zero-length payload), ``corrupt`` (not
    one JSON object), ``missing_reading`` (an analog reading null after
    parsing), else ``valid``.
    """
    missing = F.lit(False)
    for c in PLANT_ANALOGS:
        missing = missing | F.col(c).isNull()
    return (
        F.when(text.isNull() | (F.length(text) == 0), F.lit(EMPTY))
        .when(~is_object, F.lit(CORRUPT))
        .when(missing, F.lit(MISSING_READING))
        .otherwise(F.lit(VALID))
    )


def parsed_messages(messages: DataFrame, keep: tuple = ("partition", "offset")) -> DataFrame:
    """Decode and parse raw messages, keeping the ``keep`` columns, adding ``outcome``."""
    decoded = messages.select(*keep, decode(F.col("value")).alias("text"))
    parsed = parse_messages(decoded, "text", keep=keep)
    return parsed.withColumn("outcome", message_outcome(F.col("text"), F.col("is_object")))


def to_messages(df: DataFrame, carry: tuple = ("row_id",)) -> DataFrame:
    """Telemetry rows as JSON messages: the 17 plant fields in table order.

    Numbers are JSON numbers, flags JSON strings as stored; a null or NaN field
    is left out of the object.  ``carry`` columns travel beside the value.
    """
    fields = []
    for f in plant_schema().fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(f.name))
    return df.select(*[F.col(k) for k in carry], F.to_json(F.struct(*fields)).alias("value"))


def _json_number_sql(c: str) -> str:
    path = f"'$.\"{c}\"'"
    return (
        f"CASE WHEN json_type(t, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN CAST(json_extract(t, {path}) AS DOUBLE) END"
    )


def _json_text_sql(c: str) -> str:
    path = f"'$.\"{c}\"'"
    return (
        f"CASE json_type(t, {path}) WHEN 'VARCHAR' THEN json_extract_string(t, {path}) "
        f"WHEN 'BOOLEAN' THEN CAST(json_extract(t, {path}) AS VARCHAR) END"
    )


# Independent SQL (DuckDB dialect): every message of ``plant_messages`` decoded, parsed under the
# plant schema and given its outcome; columns partition, offset, text, the 17 fields, outcome.
PARSED_MESSAGES_SQL = (
    """
WITH m AS (SELECT "partition", "offset", decode(value) AS t FROM plant_messages),
o AS (
  SELECT *, CASE WHEN t IS NOT NULL AND length(t) > 0 AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE FALSE END AS is_obj
  FROM m
),
f AS (
  SELECT "partition", "offset", t AS text, is_obj, """
    + ", ".join(
        f"CASE WHEN is_obj THEN {_json_text_sql(c) if c in PLANT_FLAGS else _json_number_sql(c)} END AS {c}"
        for c in PLANT_COLUMNS
    )
    + """
  FROM o
)
SELECT *, CASE WHEN text IS NULL OR length(text) = 0 THEN 'empty'
               WHEN NOT is_obj THEN 'corrupt'
               WHEN """
    + " OR ".join(f"{c} IS NULL" for c in PLANT_ANALOGS)
    + """ THEN 'missing_reading'
               ELSE 'valid' END AS outcome
FROM f
"""
)

# Independent SQL (DuckDB dialect): message counts per parse outcome, zero counts included.
MESSAGE_PARSE_AUDIT_SQL = f"""
SELECT o.outcome, count(p.outcome) AS messages
FROM (VALUES ('valid'), ('empty'), ('corrupt'), ('missing_reading')) AS o(outcome)
LEFT JOIN ({PARSED_MESSAGES_SQL}) AS p ON p.outcome = o.outcome
GROUP BY o.outcome
"""

# Independent SQL (DuckDB dialect): unscorable messages with their reason and text.
QUARANTINE_SQL = f"""SELECT "partition", "offset", outcome AS reason, text FROM ({PARSED_MESSAGES_SQL}) WHERE outcome <> 'valid'"""

# Independent SQL (DuckDB dialect): the 17 parsed fields of every message.
FLATTEN_RECORD_SQL = f"""SELECT "partition", "offset", {", ".join(PLANT_COLUMNS)} FROM ({PARSED_MESSAGES_SQL})"""

# Independent SQL (DuckDB dialect): message payloads as text.
DECODE_PAYLOAD_SQL = """SELECT "partition", "offset", decode(value) AS text FROM plant_messages"""

_DOUBLE_FIELDS = [c for c in PLANT_COLUMNS if c not in PLANT_FLAGS]

# Independent SQL (DuckDB dialect): the 17 parsed fields of every message and its corrupt flag
# (not one JSON object, or a reading of the wrong JSON type).
PARSE_JSON_SQL = f"""
SELECT "partition", "offset", {", ".join(PLANT_COLUMNS)},
       CASE WHEN text IS NULL OR length(text) = 0 THEN FALSE
            WHEN NOT is_obj THEN TRUE
            ELSE ({" OR ".join(f"coalesce(json_type(CASE WHEN is_obj THEN text ELSE '{{}}' END, '$.\"{c}\"') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'), FALSE)" for c in _DOUBLE_FIELDS)})
       END AS corrupt
FROM ({PARSED_MESSAGES_SQL})
"""
