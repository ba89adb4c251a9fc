"""Feature preparation: flag encoding, label rules, missing-value policies,
vector packing and train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquasentry.functions.columns import complete, exact_flag, keyed_bucket, lenient_flag
from aquasentry.profiles import FLAG_SUFFIX, PLANT_FEATURES, PLANT_FLAGS, SWAT_READINGS, WADI_READINGS, Profile

LENIENT, EXACT = "lenient", "exact"


def flag_encoder(mode: str):
    """The column function of a flag encoding mode (``lenient`` or ``exact``)."""
    if mode == LENIENT:
        return lenient_flag
    if mode == EXACT:
        return exact_flag
    raise ValueError(f"unknown flag encoding {mode!r}")


def encode_flags(df: DataFrame, cols: Sequence = PLANT_FLAGS, mode: str = LENIENT) -> DataFrame:
    """Add ``<flag>Index`` (1.0 / 0.0) for each flag column, in one projection."""
    enc = flag_encoder(mode)
    return df.withColumns({c + FLAG_SUFFIX: enc(c) for c in cols})


def binarize_label(df: DataFrame, col: str = "label", normal: str = "Normal", out: str = "label_index") -> DataFrame:
    """Add ``out``: 0.0 for exactly ``normal`` (case and white space matter), else 1.0, null included."""
    return df.withColumn(out, F.when(F.col(col) == F.lit(normal), F.lit(0.0)).otherwise(F.lit(1.0)))


def label_column(profile: Profile) -> Column:
    """The profile's label as a class index (double); null stays null."""
    lab = F.col(profile.label)
    if profile.label_rule == "text":
        return F.when(lab.isNull(), F.lit(None).cast("double")).when(
            lab == F.lit(profile.normal_text), F.lit(0.0)
        ).otherwise(F.lit(1.0))
    return lab.cast("double")


def drop_incomplete(df: DataFrame, cols: Sequence) -> DataFrame:
    """Keep rows whose given columns are all non-null and not NaN; other columns are not checked."""
    return df.where(complete(cols))


def fill_zero(df: DataFrame, cols: Sequence) -> DataFrame:
    """Replace null and NaN by 0.0 in the given numeric columns only."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in cols})


def clean(df: DataFrame, cols: Sequence, policy: str) -> DataFrame:
    """Apply a missing-reading policy: ``error`` (unchanged), ``drop`` or ``zero``."""
    if policy == "drop":
        return drop_incomplete(df, cols)
    if policy == "zero":
        return fill_zero(df, cols)
    if policy == "error":
        return df
    raise ValueError(f"unknown missing-value policy {policy!r}")


def assemble(df: DataFrame, cols: Sequence = PLANT_FEATURES, invalid: str = "error", out: str = "features") -> DataFrame:
    """Pack ordered columns into one vector column.

    ``invalid="error"`` fails the job on a null or NaN value; ``"keep"`` keeps
    the row with NaN in the vector.
    """
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=invalid).transform(df)


def features_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by an ``array<double>`` for output boundaries."""
    return df.withColumn(col, F.when(F.col(col).isNotNull(), vector_to_array(F.col(col))))


def features_as_array(cols: Sequence = PLANT_FEATURES) -> Column:
    """The ordered feature columns as ``array<double>``, null readings as NaN (no vector round trip)."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in cols])


def split_keyed(df: DataFrame, key: str = "row_id", train_share: float = 0.8, seed: int = 1234, out: str = "part") -> DataFrame:
    """Label each row ``train`` or ``test`` from a hash of its key (see ``keyed_bucket``).

    Equal keys share a part and membership never depends on partitioning,
    so no shuffle or sort is needed and reruns agree.
    """
    threshold = int(round(train_share * 10000))
    return df.withColumn(
        out, F.when(keyed_bucket(F.col(key), seed) < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))
    )


def split_random(df: DataFrame, test_share: float = 0.2, seed: int = 1234, out: str = "part") -> DataFrame:
    """Label each row independently ``test`` with probability ``test_share``, else ``train``.

    A seeded ``rand`` per row; like ``randomSplit`` it depends on the
    partitioning, which the keyed split avoids.
    """
    return df.withColumn(out, F.when(F.rand(seed) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def _lenient_sql(c: str) -> str:
    return f"CASE WHEN lower(trim({c}, chr(32) || chr(9) || chr(10) || chr(13))) IN ('t', 'true', 'y', 'yes', '1') THEN 1.0 ELSE 0.0 END"


# Independent SQL (DuckDB dialect): lenient flag encoding of ``plant_readings``.
FLAG_ENCODE_LENIENT_SQL = "SELECT row_id, " + ", ".join(f"{_lenient_sql(f)} AS {f}Index" for f in PLANT_FLAGS) + " FROM plant_readings"

# Independent SQL (DuckDB dialect): exact flag encoding of ``plant_readings``.
FLAG_ENCODE_EXACT_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {f} = 'true' THEN 1.0 ELSE 0.0 END AS {f}Index" for f in PLANT_FLAGS
) + " FROM plant_readings"

# Independent SQL (DuckDB dialect): keyed 80/20 split of ``plant_readings``.
TRAIN_TEST_SPLIT_SQL = """
SELECT row_id, CASE WHEN CAST(('0x' || substr(md5(CAST(row_id AS VARCHAR) || ':1234'), 1, 8)) AS BIGINT) % 10000 < 8000
                    THEN 'train' ELSE 'test' END AS part
FROM plant_readings
"""

# Independent SQL (DuckDB dialect): WADI readings with null and NaN replaced by 0.0, label untouched.
FILL_ZERO_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE {c} END AS {c}" for c in WADI_READINGS
) + ", Attack FROM wadi_readings"

# Independent SQL (DuckDB dialect): process16 label index.
LABEL_BINARIZE_SQL = "SELECT row_id, label, CASE WHEN label = 'Normal' THEN 0.0 ELSE 1.0 END AS label_index FROM process16_readings"


def index_strings(df: DataFrame, cols: Sequence = PLANT_FLAGS, handle_invalid: str = "keep") -> tuple:
    """Replace each string column, under its own name and in place, by its frequency rank.

    The commonest value gets 0.0, ties go alphabetically, and (with
    ``keep``) null or unseen values get the next rank.  Returns
    ``(frame, fitted indexer)``; the indexer's fit is one aggregation per
    column whose result is bounded by the number of distinct values.
    """
    tmp = {c: f"_{c}_rank" for c in cols}
    indexer = StringIndexer(
        inputCols=list(cols), outputCols=[tmp[c] for c in cols], stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    ).fit(df)
    ranked = indexer.transform(df)
    return ranked.select(*[F.col(tmp[c]).alias(c) if c in tmp else F.col(c) for c in df.columns]), indexer

# Independent SQL (DuckDB dialect): SWaT rows whose 51 readings are all present and not NaN.
DROP_INCOMPLETE_SQL = (
    "SELECT row_id, CAST(sampled_at AS TIMESTAMP) AS sampled_at, "
    + ", ".join(SWAT_READINGS)
    + ", label FROM swat_readings WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ('nan', '-nan')" for c in SWAT_READINGS)
)
