"""Drift against numpy, and which model a stream gets after retraining."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquasentry.operators import models
from aquasentry.plans import lifecycle
from aquasentry.profiles import PLANT_ANALOGS, PLANT_FLAGS
from aquasentry.session import run_dir
from aquasentry.sources.messages import to_messages
from aquasentry.sources.tables import read_table

TRUE = {"t", "true", "y", "yes", "1"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_equals_numpy(spark, data_root, folder):
    readings, messages = (read_table(spark, f"{data_root}/{folder}", t) for t in ("plant_readings", "plant_messages"))
    got = {(r.day, r.feature): r for r in lifecycle.feature_drift(readings, messages).collect()}
    live = defaultdict(list)
    for r in messages.select("value", F.expr("date_from_unix_date(int(floor(unix_micros(timestamp) / 86400000000)))").alias("day")).collect():
        try:
            record = json.loads((r.value or b"").decode("utf-8", errors="replace"))
        except ValueError:
            continue
        if isinstance(record, dict):
            live[r.day].append(record)
    trained = readings.toPandas()
    assert len(got) == 15 * len(live)

    def number(value):
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else math.nan

    def flag(value):
        value = json.dumps(value) if isinstance(value, bool) else value
        return isinstance(value, str) and value.strip().lower() in TRUE

    def shares(bins, count):
        return np.maximum(np.bincount(bins, minlength=count) / max(len(bins), 1), 0.0001)

    for feature in PLANT_ANALOGS + PLANT_FLAGS:
        if feature in PLANT_FLAGS:
            before = np.array([flag(v) for v in trained[feature]], dtype=int)
        else:
            values = np.sort(trained[feature].dropna().to_numpy())
            cuts = [values[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)]

            def place(values):
                values = np.array(values, dtype=float)
                return np.where(np.isnan(values), 10, np.searchsorted(cuts, values, side="left"))

            before = place(trained[feature])
        for day, records in live.items():
            found = [r.get(feature) for r in records]
            now = np.array([flag(v) for v in found], dtype=int) if feature in PLANT_FLAGS else place([number(v) for v in found])
            missing = sum(v is None for v in found) if feature in PLANT_FLAGS else int((now == 10).sum())
            p, q = shares(before, 11), shares(now, 11)
            r = got[day, feature]
            assert (r.live_rows, r.missing_rows) == (len(records), missing)
            assert r.psi == pytest.approx(((q - p) * np.log(q / p)).sum(), abs=1e-9)


def test_only_a_better_candidate_goes_into_service(spark, sf001):
    readings, messages = read_table(spark, sf001, "plant_readings"), read_table(spark, sf001, "plant_messages")
    root = run_dir(spark, "test_service")
    # A model that learned the opposite of the truth is easily beaten.
    wrong = lifecycle.fit_plant(lifecycle.labelled_complete(readings).withColumn("label", 1 - F.col("label")))
    models.save_model(wrong, f"{root}/models/wrong")
    lifecycle.put_into_service(spark, root, f"{root}/models/wrong")
    first = {r.model: r for r in lifecycle.retrain_and_promote(readings, messages, root).collect()}
    assert first["candidate"].in_service and not first["current"].in_service
    promoted = lifecycle.path_in_service(spark, root)
    assert not promoted.endswith("wrong")
    assert first["current"].test_rows == first["candidate"].test_rows > first["candidate"].attacks > 0

    # Messages whose training part says the opposite of their test part make a bad candidate.
    rows = lifecycle.labelled_complete(readings).limit(800)
    sent = to_messages(rows).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("row_id").alias("offset"), F.current_timestamp().alias("timestamp"), F.encode("value", "UTF-8").alias("value"))
    live = lifecycle.labelled_messages(sent).where("usable")
    wrong_rows = live.where("not is_test").withColumn("label", 1 - F.col("label")).drop("is_test", "usable")
    many = wrong_rows.withColumn("row_id", F.explode(F.sequence(F.lit(1), F.lit(20))))
    second = {r.model: r for r in lifecycle.retrain_and_promote(many.unionByName(rows, allowMissingColumns=True), sent, root).collect()}
    assert second["current"].in_service and not second["candidate"].in_service
    assert second["current"].weighted_f1 == pytest.approx(lifecycle.judge(lifecycle.model_in_service(spark, root), live.where("is_test")).first().weighted_f1)
    assert lifecycle.path_in_service(spark, root) == promoted


def test_without_labelled_messages_the_current_model_stays(spark, sf001):
    readings, messages = read_table(spark, sf001, "plant_readings"), read_table(spark, sf001, "plant_messages").limit(0)
    result = {r.model: r for r in lifecycle.retrain_and_promote(readings, messages, run_dir(spark, "test_service")).collect()}
    assert result["current"].in_service and not result["candidate"].in_service
    assert {tuple(r)[1:6] for r in result.values()} == {(0, 0, 0.0, 0.0, 0.0)}


def test_a_wrong_label_is_suspect(spark, sf001):
    readings = read_table(spark, sf001, "plant_readings")
    rows = lifecycle.labelled_complete(readings)
    got = lifecycle.suspect_labels(readings).collect()
    assert len(got) == rows.count() and 0 < sum(r.suspect for r in got) < 0.05 * len(got)
    assert all(r.suspect == (r.label_probability < 0.1) for r in got)
    sure = max(got, key=lambda r: r.label_probability)
    flipped = readings.withColumn("label", F.when(F.col("row_id") == sure.row_id, 1 - F.col("label")).otherwise(F.col("label")))
    again = [r for r in lifecycle.suspect_labels(flipped).collect() if r.row_id == sure.row_id]
    assert again and all(r.suspect and r.label_probability == pytest.approx(1 - sure.label_probability) for r in again)
    alone = lifecycle.suspect_labels(readings.where(F.col("row_id") == sure.row_id)).collect()
    assert alone and {(r.label_probability, r.suspect) for r in alone} == {(None, False)}
