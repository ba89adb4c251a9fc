"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquasentry.session import run_dir

#: Most rows of ids that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def broadcast_if_few(ids: DataFrame) -> DataFrame:
    """A written table of one or two numbers per row, marked for broadcast if it is small."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and steps that read the table twice compute it once.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
