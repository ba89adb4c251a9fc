from pyspark.sql import functions as F
from aquasentry.session import run_dir

COLUMNS = ["partition", "offset", "topic", "value"]


def rule(df):
    # A fixed rule stands in for a model: these tests are about delivery, not quality.
    x = F.col("Treat_Level2")
    return df.withColumn("prediction", F.when(~F.isnan(x) & (x > 3.0), 1.0).otherwise(0.0))


def test_recorder_reports_dropped_events(spark):
    from types import SimpleNamespace

    import pytest

    from aquasentry.streaming.monitor import ProgressRecorder

    class Event(dict):
        json = "{}"

    def events(*batches):
        return [Event(id="q", runId="r", timestamp=f"2024-01-01T00:00:{b:02d}.000Z", batchId=b) for b in batches]

    recorder = ProgressRecorder(spark, run_dir(spark, "test_recorder") + "/events")
    recorder._query = SimpleNamespace(recentProgress=events(0, 1))
    assert recorder.flush() == 2
    recorder._query.recentProgress = events(1, 2)
    assert recorder.flush() == 1
    recorder._query.recentProgress = events(5, 6)
    with pytest.raises(RuntimeError, match="batches 3 to 4"):
        recorder.flush()
