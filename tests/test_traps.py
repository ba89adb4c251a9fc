"""Regression tests for behaviours where a naive pipeline loses data or misleads."""

import pytest
from pyspark.sql import functions as F

from aquasentry.operators import models
from aquasentry.operators.prepare import fill_zero, split_keyed
from aquasentry.operators.verdicts import ANOMALY_TOPIC, INVALID_TOPIC, NORMAL_TOPIC, route, with_verdict
from aquasentry.plans import detector
from aquasentry.plans.compare import prepare
from aquasentry.profiles import PLANT_COLUMNS, PROFILES, SWAT_READINGS, Profile
from aquasentry.session import run_dir


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return spark.read.parquet(f"{sf001}/plant_readings.parquet")


@pytest.fixture(scope="module")
def unit(readings):
    return detector.fit_plant(detector.labelled_complete(readings))


def test_multinomial_prediction_is_argmax(readings, unit):
    scored = models.score(unit, readings).where("prediction IS NOT NULL")
    p = models.attack_probability()
    assert scored.where((p > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_flag_encoding_travels_with_the_model(spark, readings, unit):
    path = run_dir(spark, "test_traps") + "/unit"
    models.save_model(unit, path)
    row = readings.where("Treat_Pump3 = 'true'").limit(1)
    # The same row with a spelling only the lenient encoding accepts.
    variant = row.withColumn("Treat_Pump3", F.lit(" TRUE"))
    back = models.load_model(path)
    a = models.score(back, row).select("Treat_Pump3Index").collect()[0][0]
    b = models.score(back, variant).select("Treat_Pump3Index").collect()[0][0]
    assert a == b == 1.0


def test_unscorable_messages_are_not_called_normal(spark):
    # Made-up scored messages, one of them unscorable.
    rows = [(0, 1, 7.0, None, 0.0, True), (0, 2, 7.0, 1.0, 1.0, True), (0, 3, None, None, None, False),
            (0, 4, 5.0, 0.0, 3.0, True)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, Treat_ScenarioID double, label double, prediction double, ok boolean")
    got = {r.offset: (r.topic, r.value) for r in route(df, F.col("ok")).collect()}
    assert got[1] == (NORMAL_TOPIC, "7.0,,0.0")
    assert got[2] == (ANOMALY_TOPIC, "7.0,1.0,1.0")
    assert got[3] == (INVALID_TOPIC, ",,")
    assert got[4] == (ANOMALY_TOPIC, "5.0,0.0,3.0")
    scored = df.where("prediction IS NOT NULL")
    assert with_verdict(scored, 0.0).count() + with_verdict(scored, 1.0).count() == scored.count()


def test_profile_rejects_label_as_feature():
    with pytest.raises(ValueError):
        Profile(name="bad", table="t", readings=("a", "Attack"), label="Attack", label_rule="int")
    assert len(SWAT_READINGS) == len(set(SWAT_READINGS)) == 51
    assert "FIT101" in SWAT_READINGS


def test_zero_fill_leaves_label_and_text_alone(spark):
    df = spark.createDataFrame([(float("nan"), None, None, "x"), (None, 1.0, 1, None)], "a double, b double, Attack int, s string")
    out = fill_zero(df, ["a", "b"]).collect()
    assert (out[0].a, out[0].b, out[0].Attack, out[0].s) == (0.0, 0.0, None, "x")
    assert (out[1].a, out[1].b, out[1].Attack, out[1].s) == (0.0, 1.0, 1, None)


def test_unlabelled_rows_are_not_trained_as_normal(spark, data_root):
    wadi = spark.read.parquet(f"{data_root}/sf0.01/wadi_readings.parquet")
    prepared = prepare(wadi, PROFILES["wadi_reduced"])
    assert prepared.where("label_index IS NULL").count() == 0
    assert prepared.count() == wadi.where("Attack IS NOT NULL").count()


def test_rank_stage_is_fitted_on_training_rows_only(spark, readings):
    model, _ = detector.train_detector_holdout(readings, run_dir(spark, "test_traps") + "/ranked")
    ranks = model.stages[0]
    train = split_keyed(detector.labelled_complete(readings), "row_id", 0.8).where("part = 'train'")
    seen = {r[0] for r in train.select("Treat_Pump3").where("Treat_Pump3 IS NOT NULL").distinct().collect()}
    assert set(ranks.labelsArray[0]) == seen


def test_index_name_is_required(spark):
    from aquasentry.sources.sinks import write_index

    with pytest.raises(ValueError):
        write_index(spark.range(1), "", "parquet", "/nonexistent")


def test_models_of_profiles_do_not_overwrite_each_other(spark, data_root):
    from aquasentry.plans.compare import compare

    root = run_dir(spark, "test_traps") + "/models"
    p16 = spark.read.parquet(f"{data_root}/sf0.01/process16_readings.parquet")
    out = compare(p16, PROFILES["process16"], ["naive_bayes"], root)
    assert out.count() == 4
    loaded = models.load_model(f"{root}/process16/naive_bayes")
    assert models.classifier_of(loaded).numFeatures == 16


def test_plant_column_order():
    assert PLANT_COLUMNS[0] == "Treat_ScenarioID" and PLANT_COLUMNS[-2:] == ["Dam_Chlor_Raw", "label"]


def test_naive_bayes_skips_negative_rows_under_zero_fill(spark):
    # Made-up readings: one row carries a negative value that naive Bayes cannot take.
    rows = [(1, 1.0, 2.0, 0.0), (2, 3.0, None, 1.0), (3, -1.0, 1.0, 0.0), (4, 0.5, 4.0, 1.0), (5, 2.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "row_id bigint, a double, b double, label_index double")
    est = models.preset("naive_bayes", label_col="label_index")
    unit = models.fit_unit(df, est, ["a", "b"], missing="zero")
    got = {r.row_id: r.prediction for r in models.score(unit, df).collect()}
    assert got[3] is None
    assert all(got[k] is not None for k in (1, 2, 4, 5))


def test_missing_value_policies_are_explicit(spark):
    from aquasentry.operators.prepare import clean

    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 3.0)], "a double, b double")
    assert clean(df, ["a", "b"], "drop").count() == 1
    assert clean(df, ["a", "b"], "zero").where("a = 0.0").count() == 2
    assert clean(df, ["a", "b"], "error").count() == 3
    with pytest.raises(ValueError):
        clean(df, ["a"], "guess")


def test_presets_carry_their_settings():
    lr = models.preset("logreg")
    assert (lr.getMaxIter(), lr.getRegParam(), lr.getElasticNetParam()) == (10, 0.3, 0.8)
    soft = models.preset("logreg_multinomial")
    assert (soft.getFamily(), soft.getRegParam(), soft.getElasticNetParam()) == ("multinomial", 1e-5, 0.1)
    gbt = models.preset("gbt")
    assert (gbt.getMaxBins(), gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize()) == (20, 10, 5, 0.1)
    nb = models.preset("naive_bayes")
    assert (nb.getSmoothing(), nb.getModelType()) == (8.0, "multinomial")
    mlp = models.preset("mlp", n_features=15)
    assert (list(mlp.getLayers()), mlp.getBlockSize(), mlp.getMaxIter()) == ([15, 32, 16, 2], 128, 50)
    svc = models.preset("linear_svc")
    assert (svc.getMaxIter(), svc.getRegParam()) == (10, 0.1)
    assert models.preset("random_forest").getNumTrees() == 20
    assert models.preset("decision_tree").getMaxDepth() == 5


def test_training_metrics_say_they_are_on_training_rows(spark, sf001):
    _, result = detector.trained_detector(spark, sf001, run_dir(spark, "test_traps"))
    rows = result.collect()
    assert {r.split for r in rows} == {"train"} and len(rows) == 4


def test_strings_are_ranked_in_place(spark):
    from aquasentry.operators.prepare import index_strings

    # Made-up flag values: z is commonest; a and b tie and go alphabetically.
    df = spark.createDataFrame([(1, "z"), (2, "z"), (3, "b"), (4, "a"), (5, None)], "id int, f string")
    out, _ = index_strings(df, ["f"])
    assert out.columns == ["id", "f"]
    assert {r.id: r.f for r in out.collect()} == {1: 0.0, 2: 0.0, 3: 2.0, 4: 1.0, 5: 3.0}


def test_downtime_between_runs(spark):
    import datetime as dt

    from aquasentry.operators.progress import downtime

    def at(second):
        return dt.datetime(2026, 2, 3) + dt.timedelta(seconds=second)

    # Made-up runs: q is down from 10 to 20 and from 40 to 41.5; r never is, as its runs overlap or touch.
    runs = {("q", "1"): (0, 10), ("q", "2"): (20, 40), ("q", "3"): (22, 30), ("q", "4"): (41.5, 50), ("r", "1"): (0, 15), ("r", "2"): (15, 30), ("s", "1"): (3, 4)}
    events = [(*run, at(t)) for run, ends in runs.items() for t in (*ends, *ends)]
    messages = spark.createDataFrame([(at(t),) for t in (5, 10, 10.000001, 12, 12, 20, 25, 41, 60)], "timestamp timestamp")
    got = downtime(spark.createDataFrame(events, "query_id string, run_id string, event_ts timestamp"), messages).orderBy("down_from").collect()
    assert [tuple(r) for r in got] == [("q", at(10), at(20), 10.0, 3), ("q", at(40), at(41.5), 1.5, 1)]
