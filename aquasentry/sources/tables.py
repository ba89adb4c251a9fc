"""Reading the telemetry tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquasentry.profiles import PLANT_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table lazily; projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def query(df: DataFrame, view: str, statement: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run a SQL statement over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement)


# Independent SQL (DuckDB dialect): every row and column of ``plant_readings`` in table order.
PLANT_READINGS_SQL = (
    "SELECT row_id, CAST(sampled_at AS TIMESTAMP) AS sampled_at, "
    + ", ".join(PLANT_COLUMNS)
    + " FROM plant_readings"
)
