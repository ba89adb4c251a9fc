import pytest
from pyspark.sql import functions as F

from aquasentry.operators import models
from aquasentry.operators.metrics import weighted_metrics
from aquasentry.plans import detector, training
from aquasentry.profiles import PLANT_ANALOGS
from aquasentry.session import run_dir


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return spark.read.parquet(f"{sf001}/plant_readings.parquet")


@pytest.fixture(scope="module")
def naive_bayes(readings):
    return training.fit_naive_bayes(readings)


def test_naive_bayes_parameters_match_independent_sql(spark, naive_bayes, duck):
    got = {(r["class"], r.feature): (r.pi, r.theta) for r in models.naive_bayes_parameters(spark, naive_bayes).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck.sql(training.NAIVE_BAYES_PARAMETERS_SQL).fetchall()}
    assert got.keys() == want.keys() and len(got) == 30
    for k in got:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_naive_bayes_predictions_match_independent_sql(readings, naive_bayes, duck):
    got = sorted((r.row_id, r.prediction) for r in training.naive_bayes_test_predictions(naive_bayes, readings).collect())
    want = sorted((r[0], None if r[2] is None else float(r[2])) for r in duck.sql(training.NAIVE_BAYES_TEST_PREDICTIONS_SQL).fetchall())
    assert got == want


def test_saved_unit_scores_like_the_fitted_one(spark, readings, naive_bayes):
    path = run_dir(spark, "test_models") + "/nb"
    models.save_model(naive_bayes, path)
    models.save_model(naive_bayes, path, overwrite=True)
    back = models.load_model(path)
    a = models.score(naive_bayes, readings).select("row_id", "prediction")
    b = models.score(back, readings).select("row_id", "prediction")
    assert a.exceptAll(b).count() == 0 and a.count() == readings.count()


def test_unscorable_rows_get_null_predictions(readings, naive_bayes):
    scored = models.score(naive_bayes, readings)
    bad = F.lit(False)
    for c in PLANT_ANALOGS:
        bad = bad | F.col(c).isNull() | F.isnan(c) | (F.col(c) < 0)
    assert scored.where(bad & F.col("prediction").isNotNull()).count() == 0
    assert scored.where(~bad & F.col("prediction").isNull()).count() == 0


def test_detector_quality_and_laws(spark, sf001):
    model, result = detector.trained_detector(spark, sf001, run_dir(spark, "test_detector"))
    m = {r.metric: r.value for r in result.collect()}
    assert m["accuracy"] >= 0.85 and m["weighted_recall"] == pytest.approx(m["accuracy"])
    scored = detector.batch_scores(model, spark.read.parquet(f"{sf001}/plant_readings.parquet")).where("prediction IS NOT NULL")
    rows = scored.collect()
    for r in rows[:200]:
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.prediction == (1.0 if r.probability[1] > r.probability[0] else 0.0)


def test_holdout_evaluates_on_unseen_rows(spark, readings):
    _, report = detector.train_detector_holdout(readings, run_dir(spark, "test_holdout") + "/m")
    got = {(r.metric, r["class"]): r.value for r in report.collect()}
    assert got[("accuracy", None)] >= 0.85
    assert {("precision", 0.0), ("precision", 1.0), ("recall", 0.0), ("recall", 1.0)} <= got.keys()


@pytest.mark.parametrize("name,floor", [("decision_tree", 0.85), ("linear_svc", 0.80), ("logreg", None)])
def test_presets_on_test_rows(readings, name, floor):
    out = training.fit_and_score_test(readings, name)
    acc = weighted_metrics(out).collect()[0].accuracy
    if floor is not None:
        assert acc >= floor
    if name == "linear_svc":
        assert out.where("probability IS NOT NULL").count() == 0
    else:
        assert out.where("(probability > 0.5) <> (prediction = 1.0)").count() == 0


def test_alert_threshold_raises_alerts(spark, sf001, readings):
    model, _ = detector.trained_detector(spark, sf001, run_dir(spark, "test_alert"))
    low = detector.alert_scores(model, readings, 0.1)
    assert low.where("(probability > 0.1) <> (prediction = 1.0)").count() == 0
    argmax = models.score(model, readings).where("prediction = 1.0").count()
    assert low.where("prediction = 1.0").count() >= argmax


@pytest.mark.parametrize("job, floor", [(training.run_train_random_forest, 0.85), (training.run_train_gbt, 0.85), (training.run_train_mlp, 0.0)])
def test_jobs_score_every_test_row(spark, sf001, duck, job, floor):
    got = job(spark, sf001)
    present = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in PLANT_ANALOGS)
    bucket = "('0x' || substr(md5(row_id || ':1234'), 1, 8))::BIGINT % 10000"
    want = duck.sql(f"SELECT row_id, label FROM plant_readings WHERE label IS NOT NULL AND {present} AND {bucket} >= 8000").fetchall()
    rows = got.collect()
    assert sorted((r.row_id, r.label) for r in rows) == sorted(want)
    assert all(r.prediction == float(r.probability > 0.5) for r in rows if r.probability != 0.5)
    assert sum(r.prediction == r.label for r in rows) >= floor * len(rows)
