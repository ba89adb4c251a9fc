"""Plant model presets fitted on the keyed training part and scored on the test part,
and the exactly checkable naive Bayes detector."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquasentry.functions.columns import complete, non_negative
from aquasentry.operators import models
from aquasentry.operators.prepare import split_keyed
from aquasentry.plans.detector import READINGS, fit_plant, labelled_complete
from aquasentry.profiles import PLANT_ANALOGS, PLANT_FLAGS, PLANT_LABEL
from aquasentry.session import run_dir
from aquasentry.sources.tables import read_table

NAIVE_BAYES = "naive_bayes"


def fit_and_score_test(readings: DataFrame, model: str, model_path: str | None = None) -> DataFrame:
    """Fit ``model`` on the keyed 80 % of labelled complete rows; score the other 20 %.

    Returns ``row_id, label, probability (of class 1; null without one), prediction``.
    """
    rows = split_keyed(labelled_complete(readings), "row_id", 0.8)
    train = rows.where("part = 'train'").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unit = fit_plant(train, model)
    finally:
        train.unpersist()
    if model_path is not None:
        models.save_model(unit, model_path)
    scored = models.score(unit, rows.where("part = 'test'"))
    return models.scored_view(scored, "row_id", PLANT_LABEL)


def naive_bayes_training_rows(readings: DataFrame) -> DataFrame:
    """Keyed train part with a label and all 15 features present, not NaN and >= 0 (fault code -1 excluded)."""
    rows = split_keyed(readings, "row_id", 0.8).where("part = 'train'")
    return rows.where(F.col(PLANT_LABEL).isNotNull() & complete(PLANT_ANALOGS) & non_negative(PLANT_ANALOGS))


def fit_naive_bayes(readings: DataFrame):
    """Fit the naive Bayes plant detector on its training rows (see ``naive_bayes_training_rows``)."""
    return fit_plant(naive_bayes_training_rows(readings), NAIVE_BAYES)


def naive_bayes_test_predictions(model, readings: DataFrame) -> DataFrame:
    """Every test-part row, repeats included: ``row_id, label, prediction`` (null when a feature is unusable)."""
    test = split_keyed(readings, "row_id", 0.8).where("part = 'test'")
    return models.score(model, test).select("row_id", F.col(PLANT_LABEL).alias("label"), "prediction")


def _model_path(work: str, model: str) -> str:
    return f"{work}/models/plant/{model}"


def _run_preset(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    work = run_dir(spark, f"train_{model}")
    return fit_and_score_test(read_table(spark, data_dir, READINGS), model, _model_path(work, model))


def run_train_logreg_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming detector's softmax regression, fitted on the keyed train part, scored on the test part."""
    return _run_preset(spark, data_dir, "logreg_multinomial")


def run_train_logreg_elasticnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongly regularised logistic regression preset on the plant split."""
    return _run_preset(spark, data_dir, "logreg")


def run_train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-5 decision tree on the plant split."""
    return _run_preset(spark, data_dir, "decision_tree")


def run_train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20-tree random forest on the plant split."""
    return _run_preset(spark, data_dir, "random_forest")


def run_train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (20 bins, 10 iterations) on the plant split."""
    return _run_preset(spark, data_dir, "gbt")


def run_train_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """A linear support vector classifier on the plant split; it gives no probability."""
    return _run_preset(spark, data_dir, "linear_svc")


def run_train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """A feed-forward network (15, 32, 16, 2) on the plant split."""
    return _run_preset(spark, data_dir, "mlp")


def run_train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted naive Bayes parameters ``class, feature, pi, theta``."""
    model = fit_naive_bayes(read_table(spark, data_dir, READINGS))
    return models.naive_bayes_parameters(spark, model)


def run_naive_bayes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes predictions for every keyed test-part reading (null where a feature is unusable)."""
    readings = read_table(spark, data_dir, READINGS)
    return naive_bayes_test_predictions(fit_naive_bayes(readings), readings)


def run_model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes, save it under ``<root>/plant/naive_bayes`` (overwriting), reload, report its parameters."""
    work = run_dir(spark, "model_save")
    path = _model_path(work, NAIVE_BAYES)
    model = fit_naive_bayes(read_table(spark, data_dir, READINGS))
    models.save_model(model, path)
    models.save_model(model, path, overwrite=True)
    return models.naive_bayes_parameters(spark, models.load_model(path))


def run_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved naive Bayes unit and score every reading: ``row_id, prediction``."""
    work = run_dir(spark, "model_load")
    path = _model_path(work, NAIVE_BAYES)
    readings = read_table(spark, data_dir, READINGS)
    models.save_model(fit_naive_bayes(readings), path)
    return models.score(models.load_model(path), readings).select("row_id", "prediction")


def _lenient_sql(c: str) -> str:
    return f"CASE WHEN lower(trim({c}, chr(32) || chr(9) || chr(10) || chr(13))) IN ('t', 'true', 'y', 'yes', '1') THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END"


_KEYED_TRAIN_SQL = "CAST(('0x' || substr(md5(CAST(row_id AS VARCHAR) || ':1234'), 1, 8)) AS BIGINT) % 10000 < 8000"
_NB_ROWS_SQL = (
    "SELECT label, ["
    + ", ".join(PLANT_ANALOGS + [_lenient_sql(f) for f in PLANT_FLAGS])
    + "] AS x FROM plant_readings WHERE "
    + _KEYED_TRAIN_SQL
    + " AND label IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ('nan', '-nan') AND {c} >= 0" for c in PLANT_ANALOGS)
)

# Independent SQL (DuckDB dialect): multinomial naive Bayes (smoothing 8, two classes, 15 features)
# fitted independently over ``plant_readings``: one row per (class, feature).
NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH nb_rows AS ({_NB_ROWS_SQL}),
per_feature AS (
  SELECT label AS class, j - 1 AS feature, sum(x[j]) AS s FROM nb_rows, range(1, 16) t(j) GROUP BY 1, 2
),
counts AS (SELECT label AS class, count(*) AS n FROM nb_rows GROUP BY 1),
tot AS (SELECT sum(n) AS total FROM counts),
sumc AS (SELECT class, sum(s) AS st FROM per_feature GROUP BY class)
SELECT c.class, CAST(p.feature AS INTEGER) AS feature,
       ln((c.n + 8.0) / (t.total + 2 * 8.0)) AS pi,
       ln((p.s + 8.0) / (sc.st + 15 * 8.0)) AS theta
FROM counts c JOIN per_feature p ON p.class = c.class JOIN sumc sc ON sc.class = c.class CROSS JOIN tot t
"""

def naive_bayes_scoring_sql(source: str, keys: str) -> str:
    """Independent SQL (DuckDB dialect) scoring the rows of ``source`` with the naive Bayes
    parameters of ``NAIVE_BAYES_PARAMETERS_SQL``; returns ``keys`` and ``prediction``."""
    return f"""
WITH params AS ({NAIVE_BAYES_PARAMETERS_SQL}),
scored_rows AS (
  SELECT {keys}, [{", ".join(PLANT_ANALOGS + [_lenient_sql(f) for f in PLANT_FLAGS])}] AS x,
         ({" AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ('nan', '-nan') AND {c} >= 0" for c in PLANT_ANALOGS)}) AS ok
  FROM ({source}) AS src
),
plist AS (SELECT class, any_value(pi) AS pi, list(theta ORDER BY feature) AS th FROM params GROUP BY class),
p0 AS (SELECT pi, th FROM plist WHERE class = 0.0),
p1 AS (SELECT pi, th FROM plist WHERE class = 1.0)
SELECT {keys},
       CASE WHEN coalesce(ok, FALSE) THEN
         CASE WHEN p1.pi + list_inner_product(x, p1.th) > p0.pi + list_inner_product(x, p0.th) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END
       END AS prediction
FROM (SELECT {keys}, ok, list_transform(x, lambda v: coalesce(v, 0.0::DOUBLE)) AS x FROM scored_rows) AS r, p0, p1
"""


# Independent SQL (DuckDB dialect): naive Bayes predictions on every keyed test-part row of ``plant_readings``.
NAIVE_BAYES_TEST_PREDICTIONS_SQL = naive_bayes_scoring_sql(
    f"SELECT * FROM plant_readings WHERE NOT ({_KEYED_TRAIN_SQL})", "row_id, label"
)

# Independent SQL (DuckDB dialect): naive Bayes predictions on every row of ``plant_readings``.
NAIVE_BAYES_ALL_PREDICTIONS_SQL = naive_bayes_scoring_sql("SELECT * FROM plant_readings", "row_id")

