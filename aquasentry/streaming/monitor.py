"""Recording a streaming query's progress as a table.

Progress events are kept by the query itself: the retention of
``recentProgress`` is raised before the query starts, so every trigger's
event (batch id, input rows, ``durationMs.triggerExecution``) is available
without a listener callback into Python.  ``ProgressRecorder`` appends them
to a table while the query runs, as the ``(query_id, run_id, event_ts,
progress)`` records a listener would store, which the progress operators turn
into per-batch tables.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager

from pyspark.sql import SparkSession

RETENTION_CONF = "spark.sql.streaming.numRecentProgressUpdates"
#: Events a query keeps until they are recorded: those of some minutes, at several triggers a second.
RETAINED_EVENTS = 1000


def prepare_recording(spark: SparkSession, keep: int = RETAINED_EVENTS) -> None:
    """Keep up to ``keep`` progress events per query started from now on."""
    spark.conf.set(RETENTION_CONF, str(int(keep)))


@contextmanager
def recording(spark: SparkSession, keep: int = RETAINED_EVENTS):
    """Raise progress retention for queries started inside the block, then restore the setting.

    A running query works on its own copy of the session settings, so
    restoring afterwards does not shorten the history of queries started
    inside the block.
    """
    previous = spark.conf.get(RETENTION_CONF, None)
    prepare_recording(spark, keep)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(RETENTION_CONF)
        else:
            spark.conf.set(RETENTION_CONF, previous)


class ProgressRecorder:
    """Append a running query's progress events to a table as it runs.

    Every ``every_s`` seconds (and once more at ``stop``) the events that are
    newer than the last one written are appended to ``path`` as
    ``query_id, run_id, event_ts, progress`` rows, the layout the progress
    operators read.  Only the newest event written is remembered, so memory
    stays flat however long the query runs.  Batch ids follow one another; when
    some are missing, the query dropped events before they were written, and
    ``flush`` and ``stop`` raise instead of leaving a gap in the table.
    """

    def __init__(self, spark: SparkSession, path: str, every_s: float = 30.0):
        self.spark = spark
        self.path = path
        self.every_s = every_s
        self._last = None
        self._failure = None
        self._stop = threading.Event()
        self._thread = None
        self._query = None

    def watch(self, query) -> "ProgressRecorder":
        self._query = query
        self._thread = threading.Thread(target=self._loop, name="progress-recorder", daemon=True)
        self._thread.start()
        return self

    def _loop(self) -> None:
        while not self._stop.wait(self.every_s):
            try:
                self.flush()
            except Exception as failure:
                self._failure = failure
                return

    def flush(self) -> int:
        """Write events not written yet; returns how many."""
        rows, last = [], self._last
        for p in self._query.recentProgress:
            if last is not None and p["timestamp"] <= last[0]:
                continue
            if last is not None and p["batchId"] > last[1] + 1:
                raise RuntimeError(f"progress of batches {last[1] + 1} to {p['batchId'] - 1} was dropped before it was recorded")
            last = p["timestamp"], p["batchId"]
            rows.append((p["id"], p["runId"], p["timestamp"], p.json))
        if rows:
            df = self.spark.createDataFrame(rows, "query_id string, run_id string, ts string, progress string")
            events = df.selectExpr("query_id", "run_id", "CAST(ts AS TIMESTAMP) AS event_ts", "progress")
            events.coalesce(1).write.mode("append").parquet(self.path)
        self._last = last
        return len(rows)

    def stop(self) -> None:
        """Stop polling and write what is left."""
        self._stop.set()
        if self._thread is not None:
            self._thread.join()
        if self._failure is not None:
            raise self._failure
        self.flush()
