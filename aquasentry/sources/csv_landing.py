"""Typed reading of CSV files as they landed, one text line per row.

Landed files arrive as a table of ``(file_name, line_no, line)``.  Parsing
lines with column expressions, instead of a file-per-task CSV reader, keeps the
work spread over all lines however large one file is, keeps ``file_name`` and
``line_no`` on every row for lineage, and makes malformed lines visible rather
than silently shifted or dropped.

Cells are split at commas and trimmed.  A reading cell is typed as a double
only when it is a decimal number (``NaN`` is kept as NaN); anything else
(``bad``, ``#N/A``, ``--``, empty) becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquasentry.functions.columns import trimmed
from aquasentry.profiles import PLANT_COLUMNS, PLANT_FLAGS, PROCESS16_READINGS

# A cell that reads as a double: a decimal number with optional exponent, or NaN.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_TEXT = "NaN"

PLANT_PREFIX = "landing/plant/"
PROCESS16_PREFIX = "landing/process16/"
# The header a process16 file must carry to be loaded.
PROCESS16_HEADER = ",".join(PROCESS16_READINGS + ["label"])


def _cells(line: Column) -> Column:
    """The line split at commas (a trailing carriage return removed first)."""
    return F.split(F.rtrim(line, F.lit("\r")), ",", -1)


def _cell(cells: Column, i: int) -> Column:
    """Cell ``i`` (from 1), null when the line is shorter."""
    return F.try_element_at(cells, F.lit(i))


def decimal_cell(raw: Column) -> Column:
    """A trimmed cell as a double when it is a decimal number or NaN, else null."""
    t = trimmed(raw)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t == F.lit(NAN_TEXT), F.lit(float("nan")))
    )


def text_cell(raw: Column) -> Column:
    """A trimmed text cell, null when empty."""
    t = trimmed(raw)
    return F.when(F.length(t) > 0, t)


def unquoted_cell(raw: Column) -> Column:
    """A text cell with white space kept and surrounding double quotes removed; null when empty."""
    t = F.regexp_replace(raw, r'^"(.*)"$', "$1")
    return F.when(F.length(t) > 0, t)


def _non_blank(df: DataFrame) -> DataFrame:
    return df.where(F.length(trimmed(F.col("line"))) > 0)


def landed_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Non-blank lines of the files whose name starts with ``prefix``."""
    return _non_blank(lines.where(F.col("file_name").startswith(prefix)))


def scan_plant_lines(lines: DataFrame) -> DataFrame:
    """Headerless plant CSV bound by position to the 17-column plant schema.

    Missing cells are null and extra cells are dropped; every non-blank line
    gives exactly one row keyed by ``(file_name, line_no)``.
    """
    df = landed_lines(lines, PLANT_PREFIX).select("file_name", "line_no", _cells(F.col("line")).alias("_cells"))
    cols = [F.col("file_name"), F.col("line_no")]
    for i, name in enumerate(PLANT_COLUMNS, start=1):
        raw = _cell(F.col("_cells"), i)
        typed = text_cell(raw) if name in PLANT_FLAGS else decimal_cell(raw)
        cols.append(typed.alias(name))
    return df.select(*cols)


def _process16_columns(cells: Column) -> list:
    cols = [F.col("file_name"), F.col("line_no")]
    for i, name in enumerate(PROCESS16_READINGS, start=1):
        cols.append(decimal_cell(_cell(cells, i)).alias(name))
    cols.append(unquoted_cell(_cell(cells, len(PROCESS16_READINGS) + 1)).alias("label"))
    return cols


def scan_process16_lines(lines: DataFrame) -> DataFrame:
    """process16 CSV with a header line that is skipped unchecked; cells bind by position."""
    df = landed_lines(lines, PROCESS16_PREFIX).where(F.col("line_no") > 1)
    return df.select("file_name", "line_no", _cells(F.col("line")).alias("_cells")).select(
        *_process16_columns(F.col("_cells"))
    )


def process16_headers(lines: DataFrame) -> DataFrame:
    """One row per landed process16 file: its header, whether it matches, and its data line count.

    A single aggregation pass over the files' lines; the header is line 1.
    """
    files = lines.where(F.col("file_name").startswith(PROCESS16_PREFIX))
    is_header = F.col("line_no") == 1
    blank = F.length(trimmed(F.col("line"))) == 0
    agg = files.groupBy("file_name").agg(
        F.max(F.when(is_header, trimmed(F.col("line")))).alias("header"),
        F.count(F.when(~is_header & ~blank, F.lit(1))).alias("data_lines"),
    )
    return agg.select(
        "file_name",
        "header",
        F.coalesce(F.col("header") == F.lit(PROCESS16_HEADER), F.lit(False)).alias("matches"),
        "data_lines",
    )


def ingest_process16_lines(lines: DataFrame, headers: DataFrame) -> tuple:
    """Split landed process16 files into (typed rows of accepted files, rejected files).

    A file is accepted only when its header, trimmed, equals the profile's
    header exactly.  ``headers`` is what ``process16_headers`` found, best
    written and read again: then its real size is known, and the lines are
    not shuffled by file to meet a small table.
    """
    accepted = headers.where("matches").select("file_name")
    rejected = headers.where(~F.col("matches")).select("file_name", "header")
    body = landed_lines(lines, PROCESS16_PREFIX).where(F.col("line_no") > 1)
    typed = body.join(accepted, "file_name", "left_semi").select(
        "file_name", "line_no", _cells(F.col("line")).alias("_cells")
    ).select(*_process16_columns(F.col("_cells")))
    return typed, rejected


def _plant_line_pattern() -> str:
    """One regular expression for a well-formed plant line, built from the column roles.

    17 comma-separated cells; reading cells are empty or a decimal number
    (or NaN), flag cells are any text without a comma, and the label cell is
    a non-empty number.  White space around cells is allowed.
    """
    number = r"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)"
    cells = []
    for i, name in enumerate(PLANT_COLUMNS):
        if name in PLANT_FLAGS:
            cells.append("[^,]*")
        elif i == len(PLANT_COLUMNS) - 1:
            cells.append(rf"\s*{number}\s*")
        else:
            cells.append(rf"\s*(?:{number})?\s*")
    return "^" + ",".join(cells) + "$"


PLANT_LINE_PATTERN = _plant_line_pattern()


def plant_line_check(line: Column) -> Column:
    """True for a well-formed plant line: 17 cells, reading cells empty or decimal, label present.

    A single match over the raw line, so the check stays cheap wherever the
    optimizer places it (a filter on split cells would be re-split per cell).
    """
    return line.rlike(PLANT_LINE_PATTERN)


def ingest_plant_lines(lines: DataFrame) -> tuple:
    """Split landed plant lines into (typed rows, quarantined raw lines).

    Every non-blank line lands in exactly one; each output scans the lines once.
    """
    df = landed_lines(lines, PLANT_PREFIX).select(
        "file_name", "line_no", "line", _cells(F.col("line")).alias("_cells"), plant_line_check(F.col("line")).alias("_ok")
    )
    cols = [F.col("file_name"), F.col("line_no")]
    for i, name in enumerate(PLANT_COLUMNS, start=1):
        raw = _cell(F.col("_cells"), i)
        cols.append((text_cell(raw) if name in PLANT_FLAGS else decimal_cell(raw)).alias(name))
    good = df.where("_ok").select(*cols)
    bad = df.where(~F.col("_ok")).select("file_name", "line_no", "line")
    return good, bad


# Independent SQL (DuckDB dialect): header check of the landed process16 files in ``csv_lines``.
PROCESS16_HEADERS_SQL = f"""
SELECT file_name,
       max(CASE WHEN line_no = 1 THEN trim(line, chr(32) || chr(9) || chr(10) || chr(13)) END) AS header,
       coalesce(max(CASE WHEN line_no = 1 THEN trim(line, chr(32) || chr(9) || chr(10) || chr(13)) END) = '{PROCESS16_HEADER}', FALSE) AS matches,
       count(CASE WHEN line_no <> 1 AND length(trim(line, chr(32) || chr(9) || chr(10) || chr(13))) > 0 THEN 1 END) AS data_lines
FROM csv_lines WHERE starts_with(file_name, '{PROCESS16_PREFIX}') GROUP BY file_name
"""


_WS_SQL = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_DECIMAL_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _cell_sql(i: int) -> str:
    return f"trim(cells[{i}], {_WS_SQL})"


def _number_sql(i: int) -> str:
    c = _cell_sql(i)
    return f"CASE WHEN regexp_full_match({c}, '{_DECIMAL_SQL}') THEN CAST({c} AS DOUBLE) WHEN {c} = 'NaN' THEN 'NaN'::DOUBLE END"


def _flag_sql(i: int) -> str:
    c = _cell_sql(i)
    return f"CASE WHEN length({c}) > 0 THEN {c} END"


def _lines_sql(prefix: str) -> str:
    return (
        f"SELECT file_name, line_no, line, string_split(rtrim(line, chr(13)), ',') AS cells FROM csv_lines "
        f"WHERE starts_with(file_name, '{prefix}') AND length(trim(line, {_WS_SQL})) > 0"
    )


_PLANT_CELLS_SQL = ", ".join(
    f"{_flag_sql(i) if name in PLANT_FLAGS else _number_sql(i)} AS {name}" for i, name in enumerate(PLANT_COLUMNS, start=1)
)

# Independent SQL (DuckDB dialect): landed plant lines typed by position.
PLANT_SCAN_SQL = f"SELECT file_name, line_no, {_PLANT_CELLS_SQL} FROM ({_lines_sql(PLANT_PREFIX)})"

# Independent SQL (DuckDB dialect): well-formed landed plant lines typed by position.
PLANT_INGEST_SQL = (
    f"SELECT file_name, line_no, {_PLANT_CELLS_SQL} FROM ({_lines_sql(PLANT_PREFIX)}) "
    f"WHERE regexp_full_match(line, '{PLANT_LINE_PATTERN[1:-1]}')"
)

_LABEL_CELL_SQL = "cells[17]"
_PROCESS16_CELLS_SQL = ", ".join(f"{_number_sql(i)} AS {name}" for i, name in enumerate(PROCESS16_READINGS, start=1)) + (
    f", CASE WHEN length(regexp_replace({_LABEL_CELL_SQL}, '^\"(.*)\"$', '\\1')) > 0 "
    f"THEN regexp_replace({_LABEL_CELL_SQL}, '^\"(.*)\"$', '\\1') END AS label"
)

# Independent SQL (DuckDB dialect): landed process16 lines typed by position, header line skipped.
PROCESS16_SCAN_SQL = f"SELECT file_name, line_no, {_PROCESS16_CELLS_SQL} FROM ({_lines_sql(PROCESS16_PREFIX)}) WHERE line_no > 1"

# Independent SQL (DuckDB dialect): typed lines of the process16 files whose header matches.
PROCESS16_INGEST_SQL = (
    f"SELECT s.* FROM ({PROCESS16_SCAN_SQL}) AS s JOIN ({PROCESS16_HEADERS_SQL}) AS h "
    f"ON s.file_name = h.file_name WHERE h.matches"
)
