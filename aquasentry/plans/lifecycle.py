"""Keeping the plant detector in service good: what its alerts rest on, which labels mislead it, when to
retrain it, and whether the new one is better."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquasentry.functions.columns import keyed_bucket, lenient_flag
from aquasentry.operators import metrics, models
from aquasentry.operators.ranks import order_statistics, value_counts
from aquasentry.operators.prepare import encode_flags
from aquasentry.plans.detector import DETECTOR, MESSAGES, READINGS, fit_plant, labelled_complete, trained_detector
from aquasentry.profiles import PLANT_ANALOGS, PLANT_COLUMNS, PLANT_FEATURES, PLANT_FLAGS, PLANT_LABEL
from aquasentry.session import run_dir
from aquasentry.sources.messages import VALID, parsed_messages
from aquasentry.sources.sinks import read_index, write_index
from aquasentry.sources.tables import read_table

DECILES = [(k, 10) for k in range(1, 10)]
#: A bin's share counts at least this much, so that an empty one does not make the index infinite.
LEAST_SHARE = 0.0001
DRIFT_FEATURES = [*PLANT_ANALOGS, *PLANT_FLAGS]
_BINS = range(len(DECILES) + 2)


def _bin(feature: str, cuts: Sequence[float]) -> Column:
    """0 for a missing reading; else 1 and one more for each cut below the value.  Flags: 1 or 2."""
    value = F.col(feature)
    if feature in PLANT_FLAGS:
        return lenient_flag(value).cast("int") + 1
    above = F.lit(1)
    for cut in cuts:
        above = above + (value > F.lit(cut)).cast("int")
    return F.when(value.isNull() | F.isnan(value), 0).otherwise(above)


def _binned(rows: DataFrame, counted: Column, cuts: dict[str, list[float]], by: Column) -> DataFrame:
    """Per ``by`` and feature: the counted rows, those without the value, and those in each bin."""
    features = F.explode(
        F.array(
            *(
                F.struct(F.lit(c).alias("feature"), _bin(c, cuts.get(c, [])).alias("bin"), (F.col(c).isNull() | (F.isnan(c) if c in PLANT_ANALOGS else F.lit(False))).alias("missing"))
                for c in DRIFT_FEATURES
            )
        )
    )
    long = rows.select(by.alias("day"), counted.alias("counted"), features.alias("f"))
    return long.groupBy("day", "f.feature").agg(
        F.count_if("counted").alias("rows"),
        F.count_if(F.col("counted") & F.col("f.missing")).alias("missing_rows"),
        F.array(*(F.count_if(F.col("counted") & (F.col("f.bin") == b)) for b in _BINS)).alias("bins"),
    )


def feature_drift(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each UTC day's live messages have moved from the training readings, feature by feature.

    ``psi`` is the population stability index over the training deciles of a
    reading and a bin for missing values, or over a flag's two states: 0 for
    equal shares, above about 0.25 a clear shift.  Live are all messages that
    are one JSON object, repeats included.  A reading that training never has
    counts as one bin.
    """
    counts = value_counts(readings, PLANT_ANALOGS, {"n": F.lit(True)})
    # Nine numbers for each of seven readings.
    cuts = {PLANT_ANALOGS[r.reading]: r.cuts for r in order_statistics(counts, DECILES).collect()}
    trained = _binned(readings, F.lit(True), cuts, F.lit(None)).select("feature", F.col("rows").alias("_rows"), F.col("bins").alias("_bins"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    # Counted by condition: a filter would be moved below the parse and repeat it.
    live = _binned(parsed_messages(messages, keep=("timestamp",)), F.col("is_object"), cuts, day).where("rows > 0")

    def share(bins: str, rows: str, place: int) -> Column:
        return F.greatest(F.coalesce(F.get(bins, F.lit(place)) / F.nullif(F.col(rows), F.lit(0)), F.lit(0.0)), F.lit(LEAST_SHARE))

    psi = F.lit(0.0)
    for b in _BINS:
        p, q = share("_bins", "_rows", b), share("bins", "rows", b)
        psi = psi + (q - p) * F.log(q / p)
    return live.join(trained, "feature", "left").select("day", "feature", F.col("rows").alias("live_rows"), "missing_rows", psi.alias("psi"))


def run_live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and feature, how far the live messages have moved from the detector's training readings."""
    return feature_drift(read_table(spark, data_dir, READINGS), read_table(spark, data_dir, MESSAGES))


# ---------------------------------------------------------------------------
# The model in service
# ---------------------------------------------------------------------------

_POINTER = "in_service"


def put_into_service(spark: SparkSession, root: str, model_path: str) -> None:
    """Make the saved model at ``model_path`` the one in service; readers see the old one or the new one, nothing between."""
    write_index(spark.createDataFrame([(model_path,)], "path string"), _POINTER, "parquet", root)


def path_in_service(spark: SparkSession, root: str) -> str:
    """Where the model in service lies."""
    return read_index(spark, _POINTER, "parquet", root).first().path


def model_in_service(spark: SparkSession, root: str) -> PipelineModel:
    """The model that a stream loads when it starts."""
    return models.load_model(path_in_service(spark, root))


def labelled_messages(messages: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Valid messages with label 0 or 1 as plant rows, with ``is_test`` from a hash of the payload, so repeated ones stay together."""
    parsed = parsed_messages(messages, keep=("value",))
    bucket = F.conv(F.substring(F.md5("value"), 1, 8), 16, 10).cast("long") % 10000
    usable = (F.col("outcome") == VALID) & F.col(PLANT_LABEL).isin(0.0, 1.0)
    return parsed.select(*PLANT_COLUMNS, (bucket >= round((1 - test_share) * 10000)).alias("is_test"), usable.alias("usable"))


def judge(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row: ``test_rows``, ``attacks``, ``attack_recall``, ``false_alarm_rate`` and ``weighted_f1``; shares of nothing are 0."""
    scored = models.score(model, rows)
    attack, alarm = F.col(PLANT_LABEL) == 1, F.col("prediction") == 1

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.count_if(part & whole) / F.nullif(F.count_if(whole), F.lit(0)), F.lit(0.0))

    f1 = metrics.weighted_metrics(scored, PLANT_LABEL).first().weighted_f1 or 0.0
    return scored.agg(
        F.count("*").alias("test_rows"), F.count_if(attack).alias("attacks"), share(alarm, attack).alias("attack_recall"),
        share(alarm, ~attack).alias("false_alarm_rate"), F.lit(f1).alias("weighted_f1"),
    )


def retrain_and_promote(readings: DataFrame, messages: DataFrame, root: str) -> DataFrame:
    """Train a candidate that also knows the labelled messages, and put it into service if it beats the current model.

    The model in service under ``root`` is the current one; where there is
    none yet, one is trained on ``readings`` and put into service.  Both are
    judged on the messages held out of the candidate's training, by weighted
    F1; at equal values the current one stays.  The candidate is saved beside
    it under ``root`` either way.  Returns one row per model.
    """
    spark = readings.sparkSession
    work = run_dir(spark, "retrain")
    rows = labelled_complete(readings).select(PLANT_COLUMNS)
    labelled_messages(messages).write.parquet(f"{work}/labelled")
    live = spark.read.parquet(f"{work}/labelled").where("usable")
    test = live.where("is_test").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        try:
            current = model_in_service(spark, root)
        except FileNotFoundError:
            first = f"{root}/models/{DETECTOR}-first"
            models.save_model(fit_plant(rows), first)
            put_into_service(spark, root, first)
            current = model_in_service(spark, root)
        path = f"{root}/models/{DETECTOR}-{work.rsplit('/', 1)[-1]}"
        models.save_model(fit_plant(rows.unionByName(live.where("not is_test").select(PLANT_COLUMNS))), path)
        results = {"current": judge(current, test).first(), "candidate": judge(models.load_model(path), test).first()}
    finally:
        test.unpersist()
    wins = results["candidate"].weighted_f1 > results["current"].weighted_f1
    if wins:
        put_into_service(spark, root, path)
    table = [(name, *r, wins == (name == "candidate")) for name, r in results.items()]
    return spark.createDataFrame(table, "model string, test_rows long, attacks long, attack_recall double, false_alarm_rate double, weighted_f1 double, in_service boolean")


def run_retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the plant detector with labelled live messages; the better of the two is in service afterwards."""
    return retrain_and_promote(read_table(spark, data_dir, READINGS), read_table(spark, data_dir, MESSAGES), f"{run_dir(spark, 'service')}")


# ---------------------------------------------------------------------------
# What alerts rest on, and labels that mislead
# ---------------------------------------------------------------------------


def explain_alerts(model: PipelineModel, readings: DataFrame, messages: DataFrame) -> DataFrame:
    """For each message that ``model`` calls an attack, how much each feature raised the verdict.

    ``log_odds`` is the logarithm of attack over normal probability and
    ``base`` that of a record with the mean features of the training
    ``readings``.  ``contributions`` has one number per feature: what it adds
    by being other than its mean.  They sum up to ``log_odds`` - ``base``,
    since the detector is a logistic regression.  ``main_reading`` names the
    plant column with the largest one, the first of equals.
    """
    weights = models.classifier_of(model).coefficientMatrix.toArray()
    slope = (weights[1] - weights[0]).tolist()
    trained = encode_flags(labelled_complete(readings)).agg(*(F.avg(f).alias(f) for f in PLANT_FEATURES)).first()
    names = [*PLANT_ANALOGS, *PLANT_FLAGS]
    parts = F.array(*((F.col(f) - F.lit(trained[f])) * F.lit(w) for f, w in zip(PLANT_FEATURES, slope)))
    scored = models.score(model, parsed_messages(messages))
    margins = models.vector_array("rawPrediction")
    alerts = scored.where((F.col("outcome") == VALID) & (F.col("prediction") == 1)).select(
        "partition", "offset", (F.get(margins, F.lit(1)) - F.get(margins, F.lit(0))).alias("log_odds"), parts.alias("contributions")
    )
    total = F.aggregate("contributions", F.lit(0.0), lambda a, b: a + b)
    main = F.get(F.array(*map(F.lit, names)), (F.array_position("contributions", F.array_max("contributions")) - 1).cast("int"))
    return alerts.select("partition", "offset", "log_odds", (F.col("log_odds") - total).alias("base"), "contributions", main.alias("main_reading"))


def run_explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which readings raised each attack verdict on the retained messages, and how much."""
    readings = read_table(spark, data_dir, READINGS)
    work = run_dir(spark, "explain_alerts")
    trained_detector(spark, data_dir, work)
    model = models.load_model(f"{work}/models/plant/{DETECTOR}")
    return explain_alerts(model, readings, read_table(spark, data_dir, MESSAGES))


#: A label that the other folds' model gives less than this probability is suspect.
SUSPECT_BELOW = 0.1


def suspect_labels(readings: DataFrame, folds: int = 5, below: float = SUSPECT_BELOW) -> DataFrame:
    """Training rows with the probability that a detector gives to their label which never saw them.

    Rows are dealt to ``folds`` by a hash of ``row_id``, so repeated rows share
    one, and each fold is judged by a detector trained on the others.  Where
    the others hold no rows the probability is null, and nothing is suspect.
    """
    rows = labelled_complete(readings).withColumn("fold", keyed_bucket("row_id", buckets=folds).cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{run_dir(readings.sparkSession, 'suspect_labels')}/judged"
    try:
        for fold in range(folds):
            others, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
            probability = F.lit(None).cast("double")
            if not others.isEmpty():
                own = models.score(fit_plant(others), own)
                attack = F.coalesce(models.attack_probability(), F.lit(0.0))
                probability = F.when(F.col(PLANT_LABEL) == 1, attack).otherwise(1 - attack)
            judged = own.select("row_id", PLANT_LABEL, "fold", probability.alias("label_probability"))
            judged.withColumn("suspect", F.coalesce(F.col("label_probability") < below, F.lit(False))).write.mode("append").parquet(path)
    finally:
        rows.unpersist()
    return readings.sparkSession.read.parquet(path)


def run_suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the plant detector whose label is probably wrong."""
    return suspect_labels(read_table(spark, data_dir, READINGS))
