"""Verdicts: routing scored rows to topics, verdict text, filters and output shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquasentry.functions.columns import verdict_text
from aquasentry.operators.prepare import features_as_array
from aquasentry.profiles import PLANT_COLUMNS, PLANT_FEATURES, PLANT_FLAG_INDEXES, PLANT_ID, PLANT_LABEL

# Topic names of the three verdict streams.
NORMAL_TOPIC = "normalRealtime2"
ANOMALY_TOPIC = "anormalRealtime2"
INVALID_TOPIC = "invalid"


def with_verdict(df: DataFrame, verdict: float, prediction: str = "prediction") -> DataFrame:
    """Rows predicted normal (``verdict=0.0``) or, for any other value, rows of every attack class."""
    p = F.col(prediction)
    if verdict == 0.0:
        return df.where(p == F.lit(0.0))
    return df.where(p.isNotNull() & (p != F.lit(0.0)))


def topic_of(valid: Column, prediction: Column) -> Column:
    """``invalid`` for rows that could not be scored, else normal for 0.0 and anomaly for any other class."""
    return (
        F.when(~valid | prediction.isNull(), F.lit(INVALID_TOPIC))
        .when(prediction == F.lit(0.0), F.lit(NORMAL_TOPIC))
        .otherwise(F.lit(ANOMALY_TOPIC))
    )


def format_verdict(df: DataFrame, id_col: str = PLANT_ID, label: str = PLANT_LABEL, prediction: str = "prediction", out: str = "value") -> DataFrame:
    """Add the verdict text ``scenario,label,prediction`` (empty parts for nulls)."""
    return df.withColumn(out, verdict_text(F.col(id_col), F.col(label), F.col(prediction)))


def route(df: DataFrame, valid: Column, prediction: str = "prediction", keep: Sequence = ("partition", "offset")) -> DataFrame:
    """One ``(topic, value)`` message per row, every topic in one frame so one write serves all.

    Rows that cannot be scored go to the ``invalid`` topic with an empty
    prediction part instead of being classified as normal.
    """
    topic = topic_of(valid, F.col(prediction))
    shown = F.when(topic != F.lit(INVALID_TOPIC), F.col(prediction))
    return df.select(
        *[F.col(k) for k in keep],
        topic.alias("topic"),
        verdict_text(F.col(PLANT_ID), F.col(PLANT_LABEL), shown).alias("value"),
    )


def prediction_view(df: DataFrame, key: str = "row_id", features: Sequence = PLANT_FEATURES, label: str = PLANT_LABEL) -> DataFrame:
    """``key, features (array, null as NaN), label, prediction`` of scored rows."""
    return df.select(
        F.col(key),
        features_as_array(features).alias("features"),
        F.col(label).cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def to_documents(df: DataFrame, keep: Sequence = ("row_id",)) -> DataFrame:
    """Flat search documents: kept keys, the 17 plant fields, the eight encoded flags, the prediction.

    Vectors, margins and probabilities are not exported; doubles stay doubles
    and flag strings stay text (keyword fields).
    """
    cols = [F.col(k) for k in keep] + [F.col(c) for c in PLANT_COLUMNS]
    cols += [F.col(c).cast("double") for c in PLANT_FLAG_INDEXES]
    cols.append(F.col("prediction").cast("double").alias("prediction"))
    return df.select(*cols)
