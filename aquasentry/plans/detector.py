"""Plant detector jobs: train, hold-out evaluation, scoring, export and backfill.

The detector is multinomial logistic regression over the 15 plant features
(seven analog readings, then the eight leniently encoded flags), saved as one
scoring unit together with its flag encoding (``operators.models``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquasentry.functions.columns import complete
from aquasentry.operators import metrics, models
from aquasentry.operators.prepare import split_keyed
from aquasentry.operators.verdicts import ANOMALY_TOPIC, to_documents
from aquasentry.profiles import PLANT_ANALOGS, PLANT_ANALOGS_HEAD, PLANT_FEATURES, PLANT_FLAGS, PLANT_ID, PLANT_LABEL
from aquasentry.session import run_dir
from aquasentry.sources.sinks import read_index, write_index, write_messages
from aquasentry.sources.tables import read_table
from aquasentry.streaming.detect import verdicts

DETECTOR = "logreg_multinomial"
READINGS = "plant_readings"
MESSAGES = "plant_messages"
#: Attack probability that alerts, well below an even chance: a missed attack costs more than a false alarm.
ALERT_THRESHOLD = 0.1


def labelled_complete(df: DataFrame) -> DataFrame:
    """Rows usable for training and evaluation: label present, seven analog readings present and not NaN."""
    return df.where(F.col(PLANT_LABEL).isNotNull() & complete(PLANT_ANALOGS))


def fit_plant(train: DataFrame, model: str = DETECTOR, flag_mode: str = "lenient"):
    """Fit a plant scoring unit (flag encoding + features + classifier) on ``train``."""
    est = models.preset(model, n_features=len(PLANT_FEATURES), label_col=PLANT_LABEL)
    return models.fit_unit(train, est, PLANT_FEATURES, PLANT_FLAGS, flag_mode)


def train_detector(readings: DataFrame, model_path: str, metrics_path: str | None = None, overwrite: bool = False):
    """Train on all labelled complete rows, save the unit (overwriting) and report four metrics on those rows.

    ``overwrite`` replaces an earlier model at ``model_path``.  Returns
    ``(model, metrics)`` where metrics is ``(split, metric, value)``
    with ``split = 'train'``: the detector is evaluated on the rows it learned
    from, which says how well it fits, not how well it generalises.
    """
    rows = labelled_complete(readings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_plant(rows)
        models.save_model(model, model_path, overwrite)
        scored = models.score(model, rows)
        result = metrics.evaluate(scored, PLANT_LABEL).select(F.lit("train").alias("split"), "metric", "value")
        if metrics_path is not None:
            result.write.parquet(metrics_path)
            result = readings.sparkSession.read.parquet(metrics_path)
        return model, result
    finally:
        rows.unpersist()


def rank_stage(flags=PLANT_FLAGS) -> StringIndexer:
    """Frequency ranks of the flags: commonest 0.0, ties alphabetical, null and unseen values last."""
    return StringIndexer(
        inputCols=list(flags),
        outputCols=[f + "_rank" for f in flags],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def train_detector_holdout(readings: DataFrame, model_path: str, overwrite: bool = False) -> tuple:
    """Rank-encode the flags, train on the keyed 80 % and evaluate on the other 20 %.

    The rank stage is fitted on training rows only and saved inside the unit.
    Returns ``(model, report)`` with rows ``(metric, class, value)``:
    accuracy and weighted F1 (class null), then precision and recall per class.
    """
    rows = split_keyed(labelled_complete(readings), "row_id", 0.8).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features = PLANT_ANALOGS_HEAD + [f + "_rank" for f in PLANT_FLAGS]
        est = models.preset(DETECTOR, label_col=PLANT_LABEL)
        model = models.fit_unit(rows.where("part = 'train'"), est, features, pre_stages=[rank_stage()])
        models.save_model(model, model_path, overwrite)
        scored = models.score(model, rows.where("part = 'test'")).cache()
        wide = metrics.weighted_metrics(scored, PLANT_LABEL)
        per = metrics.class_report(scored, PLANT_LABEL)
        overall = wide.selectExpr(
            "stack(2, 'accuracy', CAST(NULL AS DOUBLE), accuracy, 'weighted_f1', CAST(NULL AS DOUBLE), weighted_f1) AS (metric, class, value)"
        )
        by_class = per.selectExpr("stack(2, 'precision', class, precision, 'recall', class, recall) AS (metric, class, value)")
        report = overall.unionByName(by_class).cache()
        report.count()
        scored.unpersist()
        return model, report
    finally:
        rows.unpersist()


def score_rows(model, readings: DataFrame) -> DataFrame:
    """Score every row, repeats included; incomplete rows keep null predictions."""
    return models.score(model, readings)


def batch_scores(model, readings: DataFrame) -> DataFrame:
    """``row_id, raw_prediction, probability, prediction`` for every row (arrays of two)."""
    scored = models.score(model, readings)
    return scored.select(
        "row_id",
        models.vector_array("rawPrediction").alias("raw_prediction"),
        models.vector_array("probability").alias("probability"),
        "prediction",
    )


def alert_scores(model, readings: DataFrame, threshold: float) -> DataFrame:
    """``row_id, probability, prediction`` where prediction is 1.0 when the attack probability exceeds ``threshold``."""
    scored = models.score(model, readings.where(complete(PLANT_ANALOGS)))
    p = models.attack_probability("probability")
    return scored.select("row_id", p.alias("probability"), models.alert(p, threshold).alias("prediction"))


def score_and_index(model, readings: DataFrame, index: str, fmt: str, root: str | None = None, **options) -> None:
    """Score every reading and replace the search index's contents with the 26-field documents."""
    docs = to_documents(score_rows(model, readings), keep=("row_id", "sampled_at"))
    write_index(docs, index, fmt, root, **options)


def backfill_verdicts(model, messages: DataFrame, path: str, fmt: str = "parquet", threshold: float | None = None) -> None:
    """Score the whole retained message history as a batch and write verdicts partitioned by topic."""
    write_messages(verdicts(model, messages, threshold), fmt, path)


# ---------------------------------------------------------------------------
# Jobs over a data folder, keeping outputs under the shared checkpoint folder.
# ---------------------------------------------------------------------------


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def trained_detector(spark: SparkSession, data_dir: str, work: str):
    """Train the detector on a data folder's readings; returns ``(model, metrics)``."""
    return train_detector(_readings(spark, data_dir), f"{work}/models/plant/{DETECTOR}", f"{work}/metrics", overwrite=True)


def run_train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and report ``(split, metric, value)`` on the training rows."""
    _, result = trained_detector(spark, data_dir, run_dir(spark, "train_detector"))
    return result


def run_train_detector_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-encoded flags, keyed 80/20 split: hold-out accuracy, weighted F1 and per-class precision and recall."""
    work = run_dir(spark, "train_detector_holdout")
    _, report = train_detector_holdout(_readings(spark, data_dir), f"{work}/models/plant/{DETECTOR}_ranked", overwrite=True)
    return report


def run_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins, class probabilities and prediction for every reading, from the trained detector."""
    model, _ = trained_detector(spark, data_dir, run_dir(spark, "batch_score"))
    return batch_scores(model, _readings(spark, data_dir))


def run_score_with_alert_threshold(spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Attack probability and the alert at threshold ``threshold`` for every complete reading."""
    model, _ = trained_detector(spark, data_dir, run_dir(spark, "alert_threshold"))
    return alert_scores(model, _readings(spark, data_dir), threshold)


def run_score_and_index(spark: SparkSession, data_dir: str, index: str = "waterprocessing") -> DataFrame:
    """Score every reading and replace the search index with the documents; returns the index contents."""
    work = run_dir(spark, "score_and_index")
    model, _ = trained_detector(spark, data_dir, work)
    readings = _readings(spark, data_dir)
    score_and_index(model, readings, index, "parquet", f"{work}/index")
    return read_index(spark, index, "parquet", f"{work}/index")


def run_backfill_verdicts(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Score the retained message history as a batch and write verdicts by topic, as the live stream would have sent them."""
    work = run_dir(spark, "backfill_verdicts")
    model, _ = trained_detector(spark, data_dir, work)
    backfill_verdicts(model, read_table(spark, data_dir, MESSAGES), f"{work}/verdicts", threshold=threshold)
    return spark.read.parquet(f"{work}/verdicts").select("partition", "offset", "topic", "value")


def run_backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfilled verdicts that call every message with an attack probability above 0.1 an anomaly."""
    return run_backfill_verdicts(spark, data_dir, threshold=ALERT_THRESHOLD)


def run_fit_scoring_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the keyed train part, save, reload and score the test part with both units."""
    work = run_dir(spark, "fit_scoring_unit")
    readings = split_keyed(_readings(spark, data_dir), "row_id", 0.8)
    model = fit_plant(labelled_complete(readings.where("part = 'train'")))
    path = f"{work}/models/plant/{DETECTOR}"
    models.save_model(model, path, overwrite=True)
    reloaded = models.load_model(path)
    test = readings.where("part = 'test'").drop("part")
    # Score with the in-memory unit, then with the reloaded one over the same rows.
    first = models.score(model, test).select(*test.columns, F.col("prediction").alias("_first"))
    both = models.score(reloaded, first)
    return both.select("row_id", F.col("_first").alias("prediction"), F.col("prediction").alias("prediction_reloaded"))


def scenario_report(model, test: DataFrame) -> DataFrame:
    """Per scenario id: rows, attacks, attacks found, false alarms and attack recall.

    A hash aggregate with map-side partial counts: a scenario holding a large
    share of the rows is combined within each task before the shuffle.
    """
    scored = models.score(model, test)
    attack = F.col(PLANT_LABEL) == F.lit(1.0)
    alarm = F.col("prediction") == F.lit(1.0)
    agg = scored.groupBy("Treat_ScenarioID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(attack, F.lit(1))).alias("attacks"),
        F.count(F.when(attack & alarm, F.lit(1))).alias("found"),
        F.count(F.when(~attack & alarm, F.lit(1))).alias("false_alarms"),
    )
    return agg.withColumn("recall", F.when(F.col("attacks") > 0, F.col("found") / F.col("attacks")))


def run_scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the keyed 80 % and report detection per scenario on the other 20 %."""
    rows = split_keyed(labelled_complete(_readings(spark, data_dir)), "row_id", 0.8)
    model = fit_plant(rows.where("part = 'train'"))
    return scenario_report(model, rows.where("part = 'test'"))


def daily_quality(model, test: DataFrame, time_col: str = "sampled_at") -> DataFrame:
    """Per day of ``time_col``: rows, accuracy, attacks, attack recall and false alarms of the detector.

    A falling accuracy or recall over days says the plant has drifted from
    the training data and the detector should be retrained.  One partial
    aggregate keyed by day.
    """
    scored = models.score(model, test).where(F.col("prediction").isNotNull())
    attack = F.col(PLANT_LABEL) == F.lit(1.0)
    alarm = F.col("prediction") == F.lit(1.0)
    agg = scored.groupBy(F.to_date(F.col(time_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(PLANT_LABEL) == F.col("prediction"), F.lit(1))).alias("correct"),
        F.count(F.when(attack, F.lit(1))).alias("attacks"),
        F.count(F.when(attack & alarm, F.lit(1))).alias("found"),
        F.count(F.when(~attack & alarm, F.lit(1))).alias("false_alarms"),
    )
    return agg.select(
        "day",
        "rows",
        (F.col("correct") / F.col("rows")).alias("accuracy"),
        "attacks",
        F.when(F.col("attacks") > 0, F.col("found") / F.col("attacks")).alias("attack_recall"),
        "false_alarms",
    )


def run_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the keyed 80 % and report detection quality per sampling day on the other 20 %."""
    rows = split_keyed(labelled_complete(_readings(spark, data_dir)), "row_id", 0.8)
    model = fit_plant(rows.where("part = 'train'"))
    return daily_quality(model, rows.where("part = 'test'"))


SWEEP_THRESHOLDS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def threshold_sweep(model, test: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Attack recall and false alarms of the detector at each alert threshold, in one pass.

    Every threshold is a pair of conditional counts in a single aggregate (no
    join with the threshold list), then the counts are turned into rows.
    """
    scored = models.score(model, test).where(F.col("prediction").isNotNull())
    p = models.attack_probability()
    attack = F.col(PLANT_LABEL) == F.lit(1.0)
    aggs = [F.count(F.when(attack, F.lit(1))).alias("attacks"), F.count(F.when(~attack, F.lit(1))).alias("normals")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count(F.when(attack & (p > F.lit(t)), F.lit(1))).alias(f"found_{i}"))
        aggs.append(F.count(F.when(~attack & (p > F.lit(t)), F.lit(1))).alias(f"alarms_{i}"))
    wide = scored.agg(*aggs)
    rows = ", ".join(f"CAST({t} AS DOUBLE), found_{i}, alarms_{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr("attacks", "normals", f"stack({len(thresholds)}, {rows}) AS (threshold, found, false_alarms)")
    return long.select(
        "threshold",
        "found",
        "false_alarms",
        F.when(F.col("attacks") > 0, F.col("found") / F.col("attacks")).alias("attack_recall"),
        F.when(F.col("normals") > 0, F.col("false_alarms") / F.col("normals")).alias("false_alarm_rate"),
    )


def run_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the keyed 80 % and sweep alert thresholds on the other 20 %."""
    rows = split_keyed(labelled_complete(_readings(spark, data_dir)), "row_id", 0.8)
    model = fit_plant(rows.where("part = 'train'"))
    return threshold_sweep(model, rows.where("part = 'test'"))


def verdict_rates(model, messages: DataFrame) -> DataFrame:
    """Verdicts per producer hour and topic: the table behind an attack dashboard.

    The routing is the same as for the live stream; the counts are one
    partial aggregate keyed by (hour, topic).
    """
    routed = verdicts(model, messages, keep=("timestamp",))
    return routed.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour"), "topic").agg(
        F.count(F.lit(1)).alias("messages")
    )


def run_verdict_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the detector and count the retained messages' verdicts per producer hour and topic."""
    model, _ = trained_detector(spark, data_dir, run_dir(spark, "verdict_rates"))
    return verdict_rates(model, read_table(spark, data_dir, MESSAGES))


EPISODE_GAP_MINUTES = 10


def scenario_episodes(model, messages: DataFrame, gap_minutes: int = EPISODE_GAP_MINUTES) -> DataFrame:
    """Contiguous attack episodes per scenario: anomaly verdicts of one scenario whose producer
    times are at most ``gap_minutes`` apart, with first and last time and message count.

    Alerting once per episode instead of once per message.  One scan counts
    anomalies per scenario and time bucket as wide as the gap; all in one
    bucket belong together, so only neighbouring buckets are compared, in a
    table that grows with time and not with messages.  Anomalies without a
    scenario id or time are in no episode.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    time, anomaly = F.col("timestamp"), F.col("topic") == F.lit(ANOMALY_TOPIC)
    # Counted by condition: a filter on the topic would be moved below the parse and repeat it.
    buckets = (
        verdicts(model, messages, keep=("timestamp", PLANT_ID))
        .groupBy(PLANT_ID, F.floor(F.unix_micros(time) / gap).alias("_bucket"))
        .agg(F.min(F.when(anomaly, time)).alias("first_seen"), F.max(F.when(anomaly, time)).alias("last_seen"), F.count(F.when(anomaly, 1)).alias("messages"))
        .where((F.col("messages") > 0) & F.col(PLANT_ID).isNotNull() & F.col("_bucket").isNotNull())
    )
    in_time = Window.partitionBy(PLANT_ID).orderBy("_bucket")
    pause = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(in_time))
    starts = buckets.withColumn("_starts", F.when(pause <= gap, 0).otherwise(1))
    return starts.withColumn("_episode", F.sum("_starts").over(in_time)).groupBy(PLANT_ID, "_episode").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("messages").alias("messages")
    ).drop("_episode")


def run_scenario_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the detector and group the retained messages' anomaly verdicts into episodes per scenario."""
    model, _ = trained_detector(spark, data_dir, run_dir(spark, "scenario_episodes"))
    return scenario_episodes(model, read_table(spark, data_dir, MESSAGES))
