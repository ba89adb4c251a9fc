import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from aquasentry.operators import models
from aquasentry.plans import compare
from aquasentry.profiles import PROFILES
from aquasentry.session import run_dir


def test_process16_comparison_laws(spark, sf001):
    root = run_dir(spark, "test_compare") + "/models"
    df = spark.read.parquet(f"{sf001}/process16_readings.parquet")
    out = compare.compare(df, PROFILES["process16"], models.MODEL_NAMES, root)
    rows = out.collect()
    assert len(rows) == 28
    by = {(r.model, r.metric): r.value for r in rows}
    for m in models.MODEL_NAMES:
        assert by[(m, "weighted_recall")] == pytest.approx(by[(m, "accuracy")])
        for metric in ("accuracy", "weighted_f1", "weighted_precision", "weighted_recall"):
            assert 0.0 <= by[(m, metric)] <= 1.0
    mlp = models.load_model(f"{root}/process16/mlp")
    assert list(models.classifier_of(mlp).getLayers()) == [16, 5, 4, 2]


def test_boosted_tree_search(spark, sf001):
    profile = PROFILES["wadi_reduced"]
    prepared = compare.prepare(spark.read.parquet(f"{sf001}/wadi_readings.parquet"), profile).cache()
    unit, table = compare.tune_gbt(prepared.where("part = 'train'"), profile)
    rows = table.collect()
    assert [(r.maxDepth, r.maxIter) for r in rows] == [(5, 20), (5, 30), (10, 20), (10, 30)]
    assert sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: r.avg_weighted_f1)
    chosen = [r for r in rows if r.chosen][0]
    assert chosen.avg_weighted_f1 == best.avg_weighted_f1
    assert all(0.0 <= r.avg_weighted_f1 <= 1.0 for r in rows)
    gbt = models.classifier_of(unit)
    assert (gbt.getMaxDepth(), gbt.getMaxIter()) == (chosen.maxDepth, chosen.maxIter)
    prepared.unpersist()


def test_train_with_overridden_preset(spark, sf001):
    df = spark.read.parquet(f"{sf001}/swat_readings.parquet")
    unit = compare.train(df, "swat", "decision_tree", maxDepth=3)
    assert models.classifier_of(unit).getMaxDepth() == 3
    assert models.classifier_of(unit).numFeatures == 51


@pytest.mark.parametrize("name", ["swat", "wadi_reduced", "wadi_full"])
def test_profiles_report_shares(spark, data_root, name):
    profile = PROFILES[name]
    df = spark.read.parquet(f"{data_root}/sf0.001/{profile.table}.parquet")
    rows = compare.compare(df, profile, ["decision_tree"], run_dir(spark, "test_compare") + "/models").collect()
    by = {r.metric: r.value for r in rows}
    assert len(by) == len(rows) == 4 and all(0.0 <= v <= 1.0 for v in by.values())
    assert by["weighted_recall"] == pytest.approx(by["accuracy"])


@pytest.mark.parametrize(
    "job, profile, families",
    [
        (compare.run_compare_swat, "swat", models.MODEL_NAMES),
        (compare.run_compare_wadi, "wadi_reduced", [*models.MODEL_NAMES, compare.GBT_CV]),
        (compare.run_compare_wadi_full, "wadi_full", models.MODEL_NAMES),
    ],
)
def test_comparison_jobs_report_four_metrics_for_every_model(spark, data_root, job, profile, families):
    by = {(r.model, r.metric): r.value for r in job(spark, f"{data_root}/sf0.001").collect()}
    metrics = ("accuracy", "weighted_f1", "weighted_precision", "weighted_recall")
    assert set(by) == {(family, metric) for family in families for metric in metrics}
    assert all(0.0 <= value <= 1.0 for value in by.values())
    rows = compare.prepare(spark.read.parquet(f"{data_root}/sf0.001/{PROFILES[profile].table}.parquet"), PROFILES[profile]).where("part = 'test'").count()
    for family in families:
        accuracy = by[family, "accuracy"]
        assert by[family, "weighted_recall"] == pytest.approx(accuracy)
        assert accuracy * rows == pytest.approx(round(accuracy * rows))  # a share of the test rows


def _made_up_readings(spark, rows=400):
    """Rows made up for the test: the label follows two readings, with some noise."""
    readings = PROFILES["process16"].readings
    noise = {c: F.pmod(F.xxhash64(F.lit(i), "row_id"), F.lit(100)).cast("double") for i, c in enumerate(readings)}
    df = spark.range(rows).withColumnRenamed("id", "row_id").withColumns(noise)
    attack = (F.col(readings[0]) > 60) & (F.col(readings[1]) > 30) | (F.col(readings[2]) > 93)
    return df.withColumn(compare.LABEL, attack.cast("double"))


def test_first_trees_of_a_longer_fit_are_the_shorter_fit(spark):
    profile = PROFILES["process16"]
    df = compare.with_features(_made_up_readings(spark), profile, "row_id").cache()
    est = models.preset("gbt", label_col=compare.LABEL)
    found = compare.boosted_predictions(est.fit(df, {est.maxIter: 4}), df, [2, 4])
    for size in (2, 4):
        alone = est.fit(df, {est.maxIter: size}).transform(df).select("row_id", est.getPredictionCol())
        assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, found.select("row_id", f"after_{size}").collect()))
    df.unpersist()


def test_search_fits_each_fold_and_depth_once(spark, monkeypatch):
    monkeypatch.setattr(compare, "GBT_GRID", {"maxDepth": [1, 2], "maxIter": [2, 3]})
    fit, fits = GBTClassifier._fit, []
    monkeypatch.setattr(GBTClassifier, "_fit", lambda self, df: fits.append((self.getMaxDepth(), self.getMaxIter())) or fit(self, df))
    unit, table = compare.tune_gbt(_made_up_readings(spark), PROFILES["process16"], folds=2)
    chosen = [(r.maxDepth, r.maxIter) for r in table.collect() if r.chosen]
    assert len(chosen) == 1 and table.count() == 4
    assert sorted(fits[:-1]) == [(1, 3), (1, 3), (2, 3), (2, 3)]
    assert fits[-1:] == chosen == [(models.classifier_of(unit).getMaxDepth(), models.classifier_of(unit).getMaxIter())]
