"""Where jobs keep their working state.

Jobs that save models, write sinks or keep streaming checkpoints need a folder
that every executor and the driver share.  That is the cluster's checkpoint
folder, ``spark.checkpoint.dir``; it is read from the session and never
replaced by a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/aquasentry/{job}/{uuid.uuid4().hex}"
