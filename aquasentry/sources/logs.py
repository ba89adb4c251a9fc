"""Reading latency log files as the table the latency reports take.

A text reader has no line numbers, and a large file is split over several
tasks.  Each line's position is rebuilt from where its split starts in the
file (``_metadata.file_block_start``) and its place within the task's input
(the low bits of ``monotonically_increasing_id``), giving a key that grows
with the line's position in its file.  The key is for ordering only; it is
not a count of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row number within a task occupies the low 33 bits of monotonically_increasing_id.
_ROW_BITS = (1 << 33) - 1
# Room for the rows of one split below the split's byte offset.
_SPLIT_SHIFT = 1 << 24


def read_latency_logs(spark: SparkSession, path: str, name_col: str | None = None) -> DataFrame:
    """Latency log files under ``path`` as ``file_name, line_no, line`` (``line_no`` orders lines within a file).

    ``name_col`` names a partition column to use as the file name (for logs
    laid out as ``<name_col>=<name>/part-*``); by default the file's own name.
    """
    raw = spark.read.text(path).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))).alias("_row"),
    )
    name = F.col(name_col) if name_col else F.col("_file")
    order = F.col("_start") * F.lit(_SPLIT_SHIFT) + F.col("_row")
    return raw.select(name.cast("string").alias("file_name"), order.alias("line_no"), F.col("value").alias("line"))
