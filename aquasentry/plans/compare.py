"""Comparing classifier families on a profile's telemetry table.

Each profile is read, labelled, cleaned and split once; the prepared rows are
persisted and every model family is fitted on the train part and evaluated on
the test part from one confusion aggregate.  Models are saved under
``<root>/<profile>/<model>``, so profiles never overwrite each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target
from pyspark.sql import functions as F

from aquasentry.functions.columns import keyed_bucket
from aquasentry.operators import metrics, models
from aquasentry.operators.prepare import clean, label_column, split_keyed
from aquasentry.profiles import PROFILES, Profile
from aquasentry.session import run_dir
from aquasentry.sources.tables import read_table

LABEL = "label_index"
GBT_CV = "gbt_cv"
# The boosted-tree search grid: depth x iterations, in this order.
GBT_GRID = {"maxDepth": [5, 10], "maxIter": [20, 30]}
FOLDS = 5


def prepare(df: DataFrame, profile: Profile) -> DataFrame:
    """Labelled rows of a profile with the missing-reading policy applied and a keyed ``part`` column."""
    labelled = df.withColumn(LABEL, label_column(profile)).where(F.col(LABEL).isNotNull())
    cleaned = clean(labelled, list(profile.readings), profile.missing)
    return split_keyed(cleaned, "row_id", profile.train_share).select("row_id", *profile.readings, LABEL, "part")


def _estimator(profile: Profile, model: str):
    layers = profile.layers() if model == "mlp" else None
    return models.preset(model, n_features=profile.n_features, layers=layers, label_col=LABEL)


def with_features(prepared: DataFrame, profile: Profile, *keep: str) -> DataFrame:
    """Prepared rows as ``LABEL``, ``keep``, the assembled ``features`` and whether no reading is negative.

    Every fit reads its rows several times, so wide rows are assembled once for all fits.
    """
    before, _ = models.around_classifier(_estimator(profile, "gbt"), list(profile.readings), missing=profile.missing)
    no_negative = models.scorable(list(profile.readings), missing=profile.missing, non_negative=True)
    return before.transform(prepared.withColumn("_no_negative", no_negative)).select(LABEL, *keep, "features", "_no_negative")


def _unit(profile: Profile, est, fitted) -> PipelineModel:
    before, after = models.around_classifier(est, list(profile.readings), missing=profile.missing)
    return PipelineModel([*before.stages, fitted, *after.stages])


def fit_profile_model(train: DataFrame, profile: Profile, model: str) -> PipelineModel:
    """Fit one model family's scoring unit on a profile's training rows ``with_features``."""
    est = _estimator(profile, model)
    return _unit(profile, est, est.fit(train.where("_no_negative") if models.requires_non_negative(est) else train))


def train(df: DataFrame, profile, model: str, train_part_only: bool = True, **params):
    """Fit one model family on a profile's table and return its scoring unit.

    ``profile`` is a ``Profile`` or a profile name; ``params`` override the
    preset (``train(df, "swat", "gbt", maxDepth=7)``).  By default only the
    keyed train part is used, so the test part stays unseen.
    """
    profile = PROFILES[profile] if isinstance(profile, str) else profile
    prepared = prepare(df, profile)
    rows = prepared.where("part = 'train'") if train_part_only else prepared
    est = _estimator(profile, model)
    for name, value in params.items():
        est.set(est.getParam(name), value)
    return models.fit_unit(rows, est, list(profile.readings), missing=profile.missing)


def _test_metrics(unit, test: DataFrame, model: str) -> DataFrame:
    # A row that the model cannot score counts as a miss, so that all models are judged on the same rows.
    scored = models.score(unit, test).withColumn("prediction", F.coalesce("prediction", 1.0 - F.col(LABEL)))
    return metrics.evaluate(scored, LABEL).select(F.lit(model).alias("model"), "metric", "value")


#: Model fits that run as concurrent Spark jobs, whatever the input's size.
PARALLEL_FITS = 4


def boosted_predictions(model, df: DataFrame, sizes: Sequence) -> DataFrame:
    """What a boosted-tree model would predict after each number of iterations in ``sizes``: columns ``after_<size>``.

    Boosting only appends trees, so the first trees of a longer fit are the
    shorter fit; the predicted class is the sign of their weighted sum.
    """
    trees = [tree.setPredictionCol(f"_tree{i}") for i, tree in enumerate(model.trees[: max(sizes)])]
    votes = [F.lit(float(w)) * F.col(f"_tree{i}") for i, w in enumerate(model.treeWeights)]
    after = [F.when(sum(votes[1:size], votes[0]) > 0, 1.0).otherwise(0.0).alias(f"after_{size}") for size in sizes]
    return PipelineModel(trees).transform(df).select(*df.columns, *after)


def _f1(df: DataFrame, prediction: str) -> float:
    return MulticlassClassificationEvaluator(labelCol=LABEL, predictionCol=prediction, metricName="f1").evaluate(df)


def cross_validate(est, grid: dict, data: DataFrame, fold_col: str, folds: int, parallelism: int = PARALLEL_FITS) -> dict:
    """Mean weighted F1 of each ``(maxDepth, maxIter)`` of a boosted-tree grid over ``folds`` folds given by ``fold_col``.

    ``data`` holds assembled features, so that no fit has to assemble them
    again.  Each fold and depth is fitted once, with the most iterations; the
    validation rows are judged after each number of iterations from that fit.
    The fits are independent and run as concurrent Spark jobs (up to
    ``parallelism`` at a time), deepest first; each returns one number per
    number of iterations to the driver.
    """
    sizes = grid["maxIter"]

    def run_one(task: tuple) -> dict:
        depth, fold = task
        train = data.where(F.col(fold_col) != F.lit(fold))
        valid = data.where(F.col(fold_col) == F.lit(fold))
        judged = boosted_predictions(est.fit(train, {est.maxDepth: depth, est.maxIter: max(sizes)}), valid, sizes)
        return {(depth, size): _f1(judged, f"after_{size}") for size in sizes}

    tasks = [(depth, fold) for depth in sorted(grid["maxDepth"], reverse=True) for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(inheritable_thread_target(data.sparkSession)(run_one), tasks))
    return {(depth, size): sum(s.get((depth, size), 0.0) for s in scores) / folds for depth in grid["maxDepth"] for size in sizes}


def tune_gbt(train: DataFrame, profile: Profile, parallelism: int = PARALLEL_FITS, folds: int = FOLDS):
    """5-fold search over the boosted-tree grid ranked by weighted F1, then a refit on all training rows.

    Folds come from a keyed hash of ``row_id``, so repeated rows share a fold
    and the folds do not depend on partitioning.  Returns ``(best unit, grid
    table)`` where the table holds ``maxDepth, maxIter, avg_weighted_f1,
    chosen`` (ties go to the earlier grid point).
    """
    est = _estimator(profile, "gbt")
    fold = keyed_bucket(F.col("row_id"), seed=4321, buckets=folds).cast("int")
    data = with_features(train.withColumn("_fold", fold), profile, "_fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        avg = cross_validate(est, GBT_GRID, data, "_fold", folds, parallelism)
        best = max(avg, key=avg.get)
        fitted = est.fit(data, {est.maxDepth: best[0], est.maxIter: best[1]})
    finally:
        data.unpersist()
    rows = [(depth, size, float(f1), (depth, size) == best) for (depth, size), f1 in avg.items()]
    table = train.sparkSession.createDataFrame(rows, "maxDepth int, maxIter int, avg_weighted_f1 double, chosen boolean")
    return _unit(profile, est, fitted), table


def compare(
    df: DataFrame, profile: Profile, model_names: Sequence, root: str, tune: bool = False, parallelism: int = PARALLEL_FITS
) -> DataFrame:
    """Test metrics of each model family: rows ``(model, metric, value)``.

    The profile is prepared, split and assembled once and persisted for all fits.  The
    fits are independent, so up to ``parallelism`` of them run as concurrent
    Spark jobs (as ``CrossValidator`` does for its grid); each yields
    four metric values, the only thing brought back to the driver.  With ``tune``
    the cross-validated boosted trees are added as ``gbt_cv``; they take
    longest and so begin first.
    """
    prepared = prepare(df, profile).persist(StorageLevel.MEMORY_AND_DISK)
    train = prepared.where("part = 'train'")
    test = prepared.where("part = 'test'")
    features = with_features(train, profile).persist(StorageLevel.MEMORY_AND_DISK)

    def run_one(name: str) -> list:
        if name == GBT_CV:
            unit, _ = tune_gbt(train, profile)
        else:
            unit = fit_profile_model(features, profile, name)
        models.save_model(unit, f"{root}/{profile.name}/{name}")
        return [tuple(r) for r in _test_metrics(unit, test, name).collect()]

    names = ([GBT_CV] if tune else []) + list(model_names)
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = list(pool.map(inheritable_thread_target(df.sparkSession)(run_one), names))
    finally:
        features.unpersist()
        prepared.unpersist()
    rows = [row for part in results for row in part]
    return df.sparkSession.createDataFrame(rows, "model string, metric string, value double")


def _run(spark: SparkSession, data_dir: str, profile_name: str, tune: bool = False) -> DataFrame:
    profile = PROFILES[profile_name]
    work = run_dir(spark, f"compare_{profile_name}")
    result = compare(read_table(spark, data_dir, profile.table), profile, models.MODEL_NAMES, f"{work}/models", tune)
    result.write.parquet(f"{work}/metrics")
    return spark.read.parquet(f"{work}/metrics")


def run_compare_process16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven model families on the process16 table: test metrics per model."""
    return _run(spark, data_dir, "process16")


def run_compare_swat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven model families on the SWaT-style table (51 distinct sensors): test metrics per model."""
    return _run(spark, data_dir, "swat")


def run_compare_wadi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven model families plus the cross-validated boosted trees on the reduced WADI profile."""
    return _run(spark, data_dir, "wadi_reduced", tune=True)


def run_compare_wadi_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven model families on all 127 WADI readings, label excluded."""
    return _run(spark, data_dir, "wadi_full")


def run_compare_all_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table of test metrics for every model on every profile, with a ``profile`` column.

    The other profiles are compared while the search on the reduced WADI profile, the longest part, is under way.
    """

    def run_one(name: str) -> DataFrame:
        result = _run(spark, data_dir, name, tune=name == "wadi_reduced")
        return result.select(F.lit(name).alias("profile"), "model", "metric", "value")

    with ThreadPoolExecutor(max_workers=2) as pool:
        parts = list(pool.map(inheritable_thread_target(spark)(run_one), ["wadi_reduced", "swat", "process16", "wadi_full"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_tune_gbt_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the boosted-tree grid on the reduced WADI profile, refit, save and report the grid."""
    profile = PROFILES["wadi_reduced"]
    work = run_dir(spark, "tune_gbt_cv")
    prepared = prepare(read_table(spark, data_dir, profile.table), profile).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unit, table = tune_gbt(prepared.where("part = 'train'"), profile)
        models.save_model(unit, f"{work}/models/{profile.name}/{GBT_CV}")
        return table
    finally:
        prepared.unpersist()
