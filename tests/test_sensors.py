"""Sensor reports against plain Python over the same rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquasentry.operators import isolation
from aquasentry.operators.ranks import order_statistics, with_totals_before
from aquasentry.plans import sensors
from aquasentry.profiles import SWAT_READINGS
from aquasentry.session import run_dir
from aquasentry.sources.tables import read_table


def test_totals_reach_across_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(g, float(v), v % 5, 1) for g in range(3) for v in range(500 * g + 1)]
        table = spark.createDataFrame(rows, "g int, v double, n long, one long").repartition(6)
        got = with_totals_before(table, "g", "v", ["n", "one"]).collect()
        assert len({(r.g, r.v) for r in got}) == len(rows)
        for r in got:
            assert (r.n_before, r.one_before) == (sum(i % 5 for i in range(int(r.v))), int(r.v))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_order_statistics(spark):
    counts = {0: {1.0: 3, 2.5: 1, 9.0: 6}, 2: {-1.0: 1}}
    table = spark.createDataFrame([(r, v, n) for r, values in counts.items() for v, n in values.items()], "reading int, value double, n long")
    got = {r.reading: r.cuts for r in order_statistics(table, [(k, 10) for k in range(1, 10)]).collect()}
    for reading, values in counts.items():
        whole = sorted(v for v, n in values.items() for _ in range(n))
        assert got[reading] == [whole[math.ceil(k * len(whole) / 10) - 1] for k in range(1, 10)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_separation_equals_all_pairs(spark, data_root, folder):
    rows = read_table(spark, f"{data_root}/{folder}", "swat_readings").limit(700).cache()
    got = {r.sensor: r for r in sensors.attack_separation(rows, SWAT_READINGS).collect()}
    table = rows.toPandas()
    assert sorted(got) == sorted(SWAT_READINGS)
    for sensor in SWAT_READINGS:
        known = table[table[sensor].notna()]
        attacks, normals = (known.loc[known.label == c, sensor].to_numpy() for c in (1, 0))
        r = got[sensor]
        assert (r.attack_rows, r.normal_rows) == (len(attacks), len(normals))
        if len(attacks) and len(normals):
            higher = (attacks[:, None] > normals).sum() + (attacks[:, None] == normals).sum() / 2
            assert r.roc_area == pytest.approx(higher / len(attacks) / len(normals), abs=1e-12)
        else:
            assert r.roc_area is None
    assert {r.roc_area for r in sensors.attack_separation(rows.limit(0), SWAT_READINGS).collect()} == {None}


def test_attack_runs_cross_block_borders(spark):
    start = dt.datetime(2026, 2, 12)
    # One letter per log entry: attack, attack with alarm, normal, unlabelled.
    log = "AAnuA!n" + "A" * 9 + "u!A" + "nn!" + "uu" + "A"
    kinds = {"A": (True, False), "!": (True, True), "n": (False, True), "u": (None, True)}
    rows = [(i * 3, start + dt.timedelta(seconds=i), *kinds[k]) for i, k in enumerate(log)]
    got = sensors.attack_episodes(spark.createDataFrame(rows, "row_id long, time timestamp, attack boolean, alarm boolean"), block=10).orderBy("first_row_id").collect()
    want, run = [], []
    for row in [*rows, (None, None, False, False)]:
        if row[2]:
            run.append(row)
        elif row[2] is False and run:
            alarms = [r[1] for r in run if r[3]]
            delay = (min(alarms) - run[0][1]).total_seconds() if alarms else None
            want.append((run[0][0], run[-1][0], run[0][1], run[-1][1], len(run), len(alarms), delay))
            run = []
    assert [tuple(r) for r in got] == want


def test_detection_delay(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.01", "swat_readings")
    found = sensors.detection_delay(rows).collect()
    assert found and all((r.delay_seconds is None) == (r.alarm_entries == 0) for r in found)
    assert sum(r.alarm_entries for r in found) > 0
    later = rows.where((F.col("sampled_at") >= F.lit(sensors.TRAINED_UNTIL)) & (F.col("label") == 1))
    assert sum(r.attack_entries for r in found) == later.select("row_id").distinct().count()
    unaware = sensors.detection_delay(rows.where((F.col("sampled_at") >= F.lit(sensors.TRAINED_UNTIL)) | (F.col("label") == 0))).collect()
    assert len(unaware) == len(found) and all(r.alarm_entries == 0 for r in unaware)


def best_lag(a, b, most):
    """Lag, correlation and pairs of two columns by numpy."""
    found = []
    for lag in range(-most, most + 1):
        x, y = (a[: len(a) - lag], b[lag:]) if lag >= 0 else (a[-lag:], b[:lag])
        both = np.isfinite(x) & np.isfinite(y)
        x, y = x[both], y[both]
        if len(x) and np.ptp(x) and np.ptp(y):
            found.append((lag, np.corrcoef(x, y)[0, 1], len(x)))
    greatest = max((abs(r) for _, r, _ in found), default=0)
    return min((f for f in found if abs(f[1]) >= greatest - 1e-9), key=lambda f: (abs(f[0]), -f[0]), default=(None, None, None))


def test_lead_lag_equals_numpy(spark, data_root):
    # Log entries missing in between, repeated rows, a constant sensor and one that follows another.
    rng = np.random.default_rng(7)
    lead = np.cumsum(rng.normal(size=400))
    columns = {"a": lead, "b": np.roll(-lead, 4) + 0.01 * rng.normal(size=400), "c": np.full(400, 0.1), "d": (lead > 0).astype(float), "e": np.full(400, np.nan)}
    columns["a"] = np.where(rng.random(400) < 0.05, np.nan, columns["a"])
    rows = [(i * i, *(None if i % 50 == 7 else float(v[i]) for v in columns.values())) for i in range(400)]
    table = spark.createDataFrame(rows + rows[:30], "row_id long, " + ", ".join(f"{c} double" for c in columns))
    clean = {c: np.array([np.nan if r[1 + i] is None else r[1 + i] for r in rows]) for i, c in enumerate(columns)}
    for block in (37, 10_000):
        got = {(r.sensor_a, r.sensor_b): r for r in sensors.lead_lag(table, list(columns), most=6, block=block).collect()}
        assert len(got) == 10 and got["a", "b"].lag == 4
        for (a, b), r in got.items():
            lag, correlation, pairs = best_lag(clean[a], clean[b], 6)
            assert (r.lag, r.pairs) == (lag, pairs)
            assert r.correlation == (None if correlation is None else pytest.approx(correlation, abs=1e-9))
    assert {r.lag for r in sensors.lead_lag(table.limit(0), list(columns)).collect()} == {None}


def test_forest_finds_attacks_without_labels(spark, data_root, sf001):
    rows = read_table(spark, sf001, "swat_readings")
    scored = sensors.run_unlabelled_detector(spark, sf001)
    assert scored.count() == rows.count() and scored.where("score is null or isnan(score)").isEmpty()
    labelled = rows.select("label", *SWAT_READINGS)
    path = f"{run_dir(spark, 'test_forest')}/forest"
    isolation.save_forest(isolation.fit_forest(rows.drop("label"), "row_id", SWAT_READINGS), path)
    score = isolation.unusualness(isolation.load_forest(spark, path), SWAT_READINGS)
    again = rows.select("row_id", "sampled_at", score.alias("score"))
    assert again.exceptAll(scored).isEmpty()
    assert sensors.attack_separation(labelled.withColumn("score", score), ["score"]).first().roc_area > 0.8
    empty = isolation.fit_forest(rows.limit(0), "row_id", SWAT_READINGS)
    assert rows.select(isolation.unusualness(empty, SWAT_READINGS).alias("s")).distinct().collect() == [(0.5,)]


def test_means_reach_back_across_blocks(spark):
    rows = [(i * 2, dt.datetime(2026, 2, 3) + dt.timedelta(seconds=i), i % 2, None if i % 7 == 3 else float(i * i)) for i in range(60)]
    table = spark.createDataFrame(rows + rows[:9], "row_id long, sampled_at timestamp, label int, x double")
    for block in (21, 1000):
        got = sensors.with_history(table, ["x"], history=20, block=block).orderBy("row_id").collect()
        assert [r.row_id for r in got] == [r[0] for r in rows]
        for i, r in enumerate(got):
            known = [x for *_, x in rows[max(0, i - 19) : i + 1] if x is not None]
            assert r.x == rows[i][3] and r.x_mean == pytest.approx(sum(known) / len(known))


def test_history_detector(spark, sf001):
    rows = read_table(spark, sf001, "swat_readings")
    judged = sensors.run_train_history_detector(spark, sf001).collect()
    later = rows.groupBy("row_id").agg(F.min("sampled_at").alias("time"), F.max("label").alias("label"), *(F.max(F.nanvl(c, F.lit(None))).alias(c) for c in SWAT_READINGS))
    later = later.where(F.col("time") >= F.lit(sensors.TRAINED_UNTIL)).na.drop()
    assert sorted((r.row_id, r.label) for r in judged) == sorted((r.row_id, r.label) for r in later.collect())
    for name in ("prediction", "snapshot_prediction"):
        assert sum(r[name] == r.label for r in judged) > 0.8 * len(judged)
    unaware = sensors.history_detector(rows.where("label = 0"), run_dir(spark, "test_history") + "/m").collect()
    assert unaware and {(r.prediction, r.snapshot_prediction) for r in unaware} == {(0.0, 0.0)}
