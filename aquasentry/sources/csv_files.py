"""Reading a plant's CSV files straight from a path.

``read_csv_files`` is for files that are known to be sound;
``import_csv_files`` refuses those with another header and loads the rest.
``csv_landing`` takes landed lines apart where malformed ones must be kept and
explained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquasentry.functions.columns import trimmed
from aquasentry.profiles import PLANT_COLUMNS, PLANT_FLAGS, PROFILES
from aquasentry.sources.csv_landing import decimal_cell, text_cell


def _columns(profile: str) -> tuple[list[str], set[str]]:
    """A profile's columns in file order, and those that are text."""
    if profile == "plant":
        return PLANT_COLUMNS, set(PLANT_FLAGS)
    p = PROFILES[profile]
    return [*p.readings, p.label], {p.label} if p.label_rule == "text" else set()


def _typed(column: str, texts: set[str]) -> Column:
    return (text_cell(F.col(column)) if column in texts else decimal_cell(F.col(column))).alias(column)


def read_csv_files(spark: SparkSession, path: str, profile: str, header: bool = True, check_header: bool = True) -> DataFrame:
    """The typed rows of the CSV files under ``path``, in the columns of ``profile``.

    ``profile`` is ``plant`` or a name in ``PROFILES``.  Cells bind by
    position.  With a ``header``, each file's first line must name the
    profile's columns in order, in any case, or the read fails; without
    ``check_header`` that line is skipped unread.  A reading that is no
    decimal number is null, as are missing cells; extra cells are left out.
    """
    columns, texts = _columns(profile)
    schema = ", ".join(f"`{c}` string" for c in columns)
    cells = spark.read.schema(schema).csv(path, header=header, enforceSchema=not check_header)
    return cells.select(*[_typed(c, texts) for c in columns])


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``header``, the first line that is not blank, of each file under ``path``."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"), "value"
    )
    # A file's first part is read by one task, in order.
    first = lines.where((F.col("start") == 0) & (F.length(trimmed("value")) > 0))
    return first.groupBy("file").agg(F.min_by("value", "place").alias("header"))


def import_csv_files(spark: SparkSession, path: str, profile: str, check_header: bool = True) -> tuple[DataFrame, DataFrame]:
    """The typed rows of all files under ``path`` whose header is right, and the refused files with their header.

    Each file's first line must name the columns of ``profile`` in their order
    and case, white space and quotes around a name aside; any other file is
    refused whole, and the others load.  Without ``check_header`` none is
    refused.  Cells bind by position; an empty cell, or one that is no number,
    is null, ``NaN`` stays NaN.  Whole-number labels are of type int.
    """
    columns, texts = _columns(profile)
    cells = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).csv(path, header=True, enforceSchema=True)
    names = F.transform(F.split("header", ","), lambda name: F.btrim(trimmed(name), F.lit('"')))
    refused = file_headers(spark, path).where(F.lit(check_header) & (names != F.array(*map(F.lit, columns))))
    rows = cells.select("*", F.col("_metadata.file_path").alias("_file")).join(refused.select(F.col("file").alias("_file")), "_file", "left_anti")
    typed = rows.select(*[_typed(c, texts) for c in columns])
    if profile != "plant" and PROFILES[profile].label_rule == "int":
        typed = typed.withColumn(columns[-1], F.col(columns[-1]).cast("int"))
    return typed, refused
