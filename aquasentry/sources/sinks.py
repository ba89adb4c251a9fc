"""Writers for verdict topics, telemetry topics and search indexes.

Every writer takes the target format and options as arguments: ``kafka`` and
the Elasticsearch connector on a cluster that has them, or a file format
(``parquet``, ``json``) for folder-backed stand-ins of a topic or index.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquasentry.sources.messages import MESSAGE_SCHEMA, to_messages

ES_FORMAT = "org.elasticsearch.spark.sql"


def write_messages(df: DataFrame, fmt: str, path: str | None = None, max_records_per_file: int | None = None, **options) -> None:
    """Write ``(topic, value)`` rows as messages with no key, all topics in one pass.

    For Kafka each row goes to the topic its ``topic`` column names.  For a
    file format the folder is partitioned by ``topic``, so each topic is its
    own sub-folder and readers prune to the topics they want.
    ``max_records_per_file`` bounds the rows per file, which in turn bounds a
    file-source micro-batch read with ``maxFilesPerTrigger``.
    """
    if fmt == "kafka":
        df.select("topic", F.col("value").cast("string").alias("value")).write.format("kafka").options(**options).save()
        return
    writer = df.write.format(fmt).mode("append").options(**options).partitionBy("topic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.save(path)


def publish_telemetry(df: DataFrame, topic: str, fmt: str, path: str | None = None, carry: tuple = ("row_id",), **options) -> None:
    """Publish telemetry rows as JSON messages (see ``messages.to_messages``) to ``topic``.

    ``carry`` columns travel beside the value (a file-backed topic keeps
    them as columns; Kafka gets only the value).
    """
    msgs = to_messages(df, carry).withColumn("topic", F.lit(topic))
    write_messages(msgs, fmt, path, **options)


def read_topics(spark: SparkSession, fmt: str, path: str, topics: list | None = None) -> DataFrame:
    """Read back a folder-backed topic set as ``(topic, ...)`` rows, optionally for some topics only."""
    df = spark.read.format(fmt).load(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def land_messages(df: DataFrame, path: str, topic: str, max_records_per_file: int | None = None) -> None:
    """Publish raw messages into a folder-backed topic in the message source layout.

    Messages keep their own topic; ``topic`` is for frames without that
    column.  The folder has a sub-folder per topic and topic partition and
    serves a file stream source as a broker would.  ``max_records_per_file``
    is only for consumers that must read few messages at a time; without it
    files have their normal size.
    """
    cols = []
    for f in MESSAGE_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "topic":
            cols.append(F.lit(topic).alias("topic"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    # Gathered by topic partition, or each task would add a small file to every one and a reader would take thousands of batches.
    writer = df.select(*cols).hint("rebalance", "topic", "partition").write.mode("append").partitionBy("topic", "partition")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)


def _index_dir(root: str, index: str) -> str:
    return f"{root.rstrip('/')}/{index}"


def write_index(df: DataFrame, index: str, fmt: str, root: str | None = None, **options) -> str | None:
    """Replace the contents of search index ``index`` with ``df``'s rows.

    With the Elasticsearch connector the index is the resource and the write
    mode is overwrite.  With a file format each write lands in a new version
    folder ``<root>/<index>/version=<v>``; readers see only the newest
    complete version, so a write replaces what readers get without deleting
    anything, and a write that fails half-way is never seen.  Never appends.
    Returns the version written (None for the connector).
    """
    if not index:
        raise ValueError("an index name is required")
    if fmt == ES_FORMAT:
        df.write.format(fmt).options(**options).mode("overwrite").save(index)
        return None
    if root is None:
        raise ValueError("a root folder is required for a file-backed index")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).options(**options).save(f"{_index_dir(root, index)}/version={version}")
    return version


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete ``version=`` sub-folder of ``folder`` (one with a success marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(name[len("version="):])
    return max(versions) if versions else None


def read_index(spark: SparkSession, index: str, fmt: str, root: str | None = None, schema=None, **options) -> DataFrame:
    """Read an index's current contents."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == ES_FORMAT:
        return reader.load(index)
    folder = _index_dir(root, index)
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"index {index!r} has no complete version under {folder}")
    return reader.load(f"{folder}/version={version}")
