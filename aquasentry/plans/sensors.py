"""What the sensors of the larger plant tell about attacks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquasentry.functions.columns import complete
from aquasentry.operators import isolation, models
from aquasentry.operators.ranks import value_counts, with_totals_before
from aquasentry.operators.sequence import SUM, value_before
from aquasentry.profiles import PROFILES, SWAT_READINGS
from aquasentry.session import run_dir
from aquasentry.sources.tables import read_table

SWAT = PROFILES["swat"]
#: Rows before this time train the detector whose reaction is measured on the later ones.
TRAINED_UNTIL = dt.datetime(2026, 2, 12, tzinfo=dt.timezone.utc)


def attack_separation(rows: DataFrame, readings: Sequence[str], label: str = "label") -> DataFrame:
    """How well each reading alone tells attacks (``label`` 1) from normal operation (0).

    ``roc_area`` is the share of all pairs of an attack row and a normal row
    in which the attack has the higher reading, equal ones counting half; null
    without pairs.  Rows that lack the reading are left out for it, repeated
    rows count each time.
    """
    classes = {"attack_rows": F.col(label) == 1, "normal_rows": F.col(label) == 0}
    counts = value_counts(rows.where(F.col(label).isin(0, 1)), readings, classes)
    ranked = with_totals_before(counts, "reading", "value", ["normal_rows"])
    higher = F.sum(F.col("attack_rows") * (F.col("normal_rows_before") + F.col("normal_rows") / 2))
    areas = ranked.groupBy("reading").agg(F.sum("attack_rows").alias("attack_rows"), F.sum("normal_rows").alias("normal_rows"), higher.alias("_higher"))
    names = rows.sparkSession.createDataFrame(list(enumerate(readings)), "reading int, sensor string")
    pairs = F.col("attack_rows").cast("double") * F.col("normal_rows")
    return names.join(areas, "reading", "left").select(
        "sensor", *(F.coalesce(c, F.lit(0)).alias(c) for c in classes), F.when(pairs > 0, F.col("_higher") / pairs).alias("roc_area")
    )


def run_sensor_attack_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each of the 51 SWaT readings alone separates attacks from normal operation."""
    return attack_separation(read_table(spark, data_dir, SWAT.table), SWAT_READINGS)


def attack_episodes(entries: DataFrame, block: int = 100_000) -> DataFrame:
    """Runs of attack entries in the order of ``row_id``, and how soon each raised an alarm.

    ``entries`` has unique ``row_id``, ``time``, ``attack`` and ``alarm``; an
    entry whose ``attack`` is null is passed over.  ``delay_seconds`` leads from
    the first time of the run to the first alarm in it, null without alarm.
    """
    labelled = entries.where(F.col("attack").isNotNull()).withColumn("_normal", (~F.col("attack")).cast("long"))
    # Attack entries with as many normal ones before them follow each other.
    runs = value_before(labelled, [], "row_id", "_normal", SUM, block, "_run").where("attack").groupBy("_run")
    alarm = F.min(F.when(F.col("alarm"), F.col("time")))
    return runs.agg(
        F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"), F.min("time").alias("started_at"), F.max("time").alias("ended_at"),
        F.count("*").alias("attack_entries"), F.count_if("alarm").alias("alarm_entries"), ((F.unix_micros(alarm) - F.unix_micros(F.min("time"))) / 1e6).alias("delay_seconds"),
    ).drop("_run")


def detection_delay(rows: DataFrame, until: dt.datetime = TRAINED_UNTIL) -> DataFrame:
    """Train a decision tree on the rows before ``until`` and report when it noticed each later attack.

    All rows of one ``row_id`` are one log entry: its time is their earliest,
    and it is an attack, or raises an alarm, if any of them is or does.
    Without attacks to learn from, nothing raises an alarm.
    """
    past = rows.where((F.col("sampled_at") < F.lit(until)) & F.col(SWAT.label).isNotNull() & complete(SWAT_READINGS))
    later = rows.where(F.col("sampled_at") >= F.lit(until))
    if past.where(F.col(SWAT.label) == 1).isEmpty():
        judged = later.withColumn("prediction", F.lit(0.0))
    else:
        tree = models.preset("decision_tree", label_col=SWAT.label)
        judged = models.score(models.fit_unit(past, tree, SWAT_READINGS), later)
    entries = judged.groupBy("row_id").agg(
        F.min("sampled_at").alias("time"), F.max(F.col(SWAT.label) == 1).alias("attack"), F.coalesce(F.max(F.col("prediction") == 1), F.lit(False)).alias("alarm")
    )
    return attack_episodes(entries)


def run_attack_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack episodes since 2026-02-12 and how soon a detector trained on the days before noticed them."""
    return detection_delay(read_table(spark, data_dir, SWAT.table))


def run_unlabelled_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each SWaT row is, from a forest that was learned without labels, saved and loaded again.

    ``attack_separation`` of the scores tells how well they find attacks where labels exist.
    """
    rows, path = read_table(spark, data_dir, SWAT.table), f"{run_dir(spark, 'unlabelled_detector')}/models/swat/isolation"
    isolation.save_forest(isolation.fit_forest(rows, "row_id", SWAT_READINGS), path)
    return rows.select("row_id", "sampled_at", isolation.unusualness(isolation.load_forest(spark, path), SWAT_READINGS).alias("score"))


#: Log entries, the judged one included, whose mean a detector with history sees, and entries sorted by one task.
HISTORY, HISTORY_BLOCK = 20, 100_000


def with_history(rows: DataFrame, readings: Sequence[str], history: int = HISTORY, block: int = HISTORY_BLOCK) -> DataFrame:
    """One row per log entry: ``row_id``, ``time``, ``label``, the ``readings`` and ``<reading>_mean`` over it and the entries just before.

    All rows of one ``row_id`` are one entry, with their earliest time, greatest
    label and each reading's greatest finite value.  A mean leaves out missing
    readings; the first entries have fewer before them.
    """
    values = [F.max(F.when(F.abs(F.col(c)) < float("inf"), F.col(c))).alias(c) for c in readings]
    entries = rows.groupBy("row_id").agg(F.min("sampled_at").alias("time"), F.max(SWAT.label).alias("label"), *values)
    one = entries.withColumns({"_log": F.lit(0), "_entries": F.lit(1).cast("long")})
    numbered = with_totals_before(one, "_log", "row_id", ["_entries"]).withColumnRenamed("_entries_before", "_number")
    # Each block also gets the last entries of the one before it.
    at = F.floor(F.col("_number") / block)
    also = F.when(F.col("_number") % block > block - history, at + 1)
    dealt = numbered.withColumn("_block", F.explode(F.array_compact(F.array(at, also))))
    recent = Window.partitionBy("_block").orderBy("_number").rowsBetween(1 - history, 0)
    means = dealt.select("*", *(F.avg(c).over(recent).alias(f"{c}_mean") for c in readings))
    return means.where(F.col("_block") == at).select("row_id", "time", "label", *readings, *(f"{c}_mean" for c in readings))


def history_detector(rows: DataFrame, model_path: str, until: dt.datetime = TRAINED_UNTIL) -> DataFrame:
    """Judge each entry since ``until`` by boosted trees that know the recent means, and by ones that do not.

    Both learn from the entries before; the one with history is saved at
    ``model_path``.  Entries without label or with a missing reading only count
    in means.  Without attacks to learn from, every prediction is 0.
    """
    spark = rows.sparkSession
    path = f"{run_dir(spark, 'history_detector')}/entries"
    with_history(rows, SWAT_READINGS).write.parquet(path)
    entries = spark.read.parquet(path).where(F.col("label").isNotNull() & complete(SWAT_READINGS))
    past, judged = entries.where(F.col("time") < F.lit(until)), entries.where(F.col("time") >= F.lit(until))
    if past.where("label = 1").isEmpty():
        none = F.lit(0.0)
        return judged.select("row_id", F.col("label").cast("int").alias("label"), none.alias("prediction"), none.alias("snapshot_prediction"))
    snapshot, history = (
        models.fit_unit(past, models.preset("gbt"), features) for features in (SWAT_READINGS, [*SWAT_READINGS, *(f"{c}_mean" for c in SWAT_READINGS)])
    )
    models.save_model(history, model_path)
    first = models.score(snapshot, judged).select(*judged.columns, F.col("prediction").alias("snapshot_prediction"))
    return models.score(models.load_model(model_path), first).select("row_id", F.col("label").cast("int").alias("label"), "prediction", "snapshot_prediction")


def run_train_history_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a SWaT detector that knows the last 20 log entries, and one that does not, and judge the days since 2026-02-12."""
    return history_detector(read_table(spark, data_dir, SWAT.table), f"{run_dir(spark, 'history_detector')}/models/swat/gbt_history")


#: Furthest lag compared, and log entries that one task multiplies at once.
MOST_LAG, LAG_BLOCK = 30, 50_000
#: Correlations closer than this are equal.
SAME = 1e-9
_SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def _lagged_sums(table: pa.Table, most: int, block: int) -> pa.Table:
    """Sums over a block's entries for every two sensors and lag, from matrix products; the entries after the block only follow."""
    table = table.sort_by("number")
    number = table["number"].to_numpy()
    own = int((number // block == number[0] // block).sum())
    values = table["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(number), -1)
    known = np.isfinite(values).astype(float)
    values = np.where(known > 0, values, 0.0)
    sides = [known, values, values * values]
    a, b = np.triu_indices(values.shape[1], 1)
    rows = []
    for lag in range(most + 1):
        first, then = ([x[:own][: len(number) - lag] for x in sides], [x[lag : own + lag] for x in sides])
        n, x, y, xx, yy, xy = (first[i].T @ then[j] for i, j in ((0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1)))
        rows.append((lag, n[a, b], x[a, b], y[a, b], xx[a, b], yy[a, b], xy[a, b]))
        if lag:  # the second sensor first: its place is that of x
            rows.append((-lag, n[b, a], y[b, a], x[b, a], yy[b, a], xx[b, a], xy[b, a]))
    lags = np.repeat(np.array([r[0] for r in rows], dtype=np.int32), len(a))
    sums = [np.concatenate([r[i] for r in rows]) for i in range(1, 7)]
    pairs = [np.tile(side.astype(np.int32), len(rows)) for side in (a, b)]
    return pa.table([*pairs, lags, *sums], names=["a", "b", "lag", *_SUMS])


def lead_lag(rows: DataFrame, readings: Sequence[str], most: int = MOST_LAG, block: int = LAG_BLOCK) -> DataFrame:
    """Which of every two sensors reacts first, and how many log entries later the other follows.

    All rows of one ``row_id`` are one entry, with each sensor's greatest finite
    value.  ``lag`` is the shift of ``sensor_b`` against ``sensor_a``, from
    -``most`` to ``most`` entries, at which their values correlate most, the
    nearest to 0 and then the positive one among equals; ``correlation`` and
    ``pairs``, the entries compared, are those at that lag.  All are null for a
    pair that never correlates, such as with a constant sensor.
    """
    spark = rows.sparkSession
    values = [F.max(F.when(F.abs(F.col(c)) < float("inf"), F.col(c).cast("double"))).alias(c) for c in readings]
    # Distances from a usual value keep the sums of squares exact.
    usual = rows.agg(*(F.percentile_approx(F.when(F.abs(F.col(c)) < float("inf"), F.col(c)), 0.5).alias(c) for c in readings)).first()
    entries = rows.groupBy("row_id").agg(*values).select(
        F.lit(0).alias("log"), "row_id", F.lit(1).cast("long").alias("entries"), F.array(*(F.col(c) - F.lit(usual[c] or 0.0) for c in readings)).alias("values")
    )
    numbered = with_totals_before(entries, "log", "row_id", ["entries"]).select(F.col("entries_before").alias("number"), "values")
    at = F.floor(F.col("number") / block)
    also = F.when((F.col("number") % block < most) & (at > 0), at - 1)
    dealt = numbered.withColumn("block", F.explode(F.array_compact(F.array(at, also))))

    def sums(table: pa.Table) -> pa.Table:
        return _lagged_sums(table, most, block)

    parts = dealt.groupBy("block").applyInArrow(sums, "a int, b int, lag int, " + ", ".join(f"{s} double" for s in _SUMS))
    total = parts.groupBy("a", "b", "lag").agg(*(F.sum(s).alias(s) for s in _SUMS))
    spread_x, spread_y = (F.col("n") * F.col(s * 2) - F.col(s) * F.col(s) for s in "xy")
    # What rounding leaves of a constant's spread is none.
    varies = (spread_x > 1e-12 * F.col("n") * F.col("xx")) & (spread_y > 1e-12 * F.col("n") * F.col("yy"))
    correlation = (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / (F.sqrt(spread_x) * F.sqrt(spread_y))
    found = total.select("a", "b", "lag", "n", F.when(varies, correlation).alias("correlation")).where("correlation is not null")
    greatest = found.groupBy("a", "b").agg(F.max(F.abs("correlation")).alias("greatest"))
    near = found.join(greatest, ["a", "b"]).where(F.abs("correlation") >= F.col("greatest") - SAME)
    chosen = near.groupBy("a", "b").agg(F.min_by(F.struct("lag", "correlation", F.col("n").cast("long").alias("pairs")), F.struct(F.abs("lag"), -F.col("lag"))).alias("best"))
    names = [(i, j, readings[i], readings[j]) for i, j in combinations(range(len(readings)), 2)]
    return spark.createDataFrame(names, "a int, b int, sensor_a string, sensor_b string").join(chosen, ["a", "b"], "left").select("sensor_a", "sensor_b", "best.*")


def run_sensor_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of every two SWaT sensors reacts first, within 30 log entries."""
    return lead_lag(read_table(spark, data_dir, SWAT.table), SWAT_READINGS)
