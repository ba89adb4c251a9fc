"""Detection quality from one confusion aggregate.

Every metric is derived from ``groupBy(label, prediction).count()``: a hash
aggregate with map-side partial counts, whose result has at most
classes x classes rows however large the scored table is.  All later steps
work on that tiny table, so four (or six) metrics cost one pass over the data
instead of one pass each.

For class ``c``: ``tp`` correct predictions, ``n`` true rows, ``m``
predicted rows, ``N`` all rows; ``P = tp/m``, ``R = tp/n``,
``F = 2PR/(P+R)``, each 0 when its denominator is 0.  Classes are those that
occur as a label or a prediction.  Weighted metrics weight each class by
``n``; they equal MLlib's ``MulticlassClassificationEvaluator``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTED_METRICS = ["accuracy", "weighted_f1", "weighted_precision", "weighted_recall"]


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return df.groupBy(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def class_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per class: ``class, true_rows, predicted_rows, correct, precision, recall, f1``."""
    conf = confusion(df, label, prediction)
    zero = F.lit(0).cast("bigint")
    hit = F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(zero)
    sides = F.array(
        F.struct(F.col("label").alias("class"), F.col("rows").alias("n"), zero.alias("m"), hit.alias("tp")),
        F.struct(F.col("prediction").alias("class"), zero.alias("n"), F.col("rows").alias("m"), zero.alias("tp")),
    )
    per = (
        conf.select(F.explode(sides).alias("e"))
        .select("e.*")
        .groupBy("class")
        .agg(F.sum("n").alias("true_rows"), F.sum("m").alias("predicted_rows"), F.sum("tp").alias("correct"))
    )
    p = _ratio(F.col("correct"), F.col("predicted_rows"))
    r = _ratio(F.col("correct"), F.col("true_rows"))
    per = per.withColumns({"precision": p, "recall": r})
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return per.withColumn("f1", f1).select("class", "true_rows", "predicted_rows", "correct", "precision", "recall", "f1")


def weighted_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``accuracy, weighted_f1, weighted_precision, weighted_recall``."""
    rep = class_report(df, label, prediction)
    n = F.sum("true_rows")

    def weighted(col: str) -> Column:
        return F.sum(F.col(col) * F.col("true_rows")) / n

    return rep.agg(
        (F.sum("correct") / n).alias("accuracy"),
        weighted("f1").alias("weighted_f1"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
    )


def evaluate(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The four weighted metrics as rows ``(metric, value)``."""
    wide = weighted_metrics(df, label, prediction)
    stack = ", ".join(f"'{m}', {m}" for m in WEIGHTED_METRICS)
    return wide.selectExpr(f"stack({len(WEIGHTED_METRICS)}, {stack}) AS (metric, value)")


def metric_value(df: DataFrame, metric: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """A single weighted metric as a one-row ``value`` table."""
    return weighted_metrics(df, label, prediction).select(F.col(metric).alias("value"))


def precision_by_label(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``class, precision`` for every class."""
    return class_report(df, label, prediction).select("class", "precision")


def recall_by_label(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``class, recall`` for every class."""
    return class_report(df, label, prediction).select("class", "recall")


# Independent SQL (DuckDB dialect) of the per-class report over a table ``scored(label, prediction)``.
CLASS_REPORT_SQL = """
WITH conf AS (
  SELECT CAST(label AS DOUBLE) AS label, CAST(prediction AS DOUBLE) AS prediction, count(*) AS rows
  FROM scored GROUP BY 1, 2
), sides AS (
  SELECT label AS class, rows AS n, 0 AS m, CASE WHEN label = prediction THEN rows ELSE 0 END AS tp FROM conf
  UNION ALL
  SELECT prediction AS class, 0 AS n, rows AS m, 0 AS tp FROM conf
), per AS (
  SELECT class, CAST(sum(n) AS BIGINT) AS true_rows, CAST(sum(m) AS BIGINT) AS predicted_rows,
         CAST(sum(tp) AS BIGINT) AS correct
  FROM sides GROUP BY class
), pr AS (
  SELECT *, CASE WHEN predicted_rows > 0 THEN correct / predicted_rows ELSE 0.0 END AS precision,
            CASE WHEN true_rows > 0 THEN correct / true_rows ELSE 0.0 END AS recall
  FROM per
)
SELECT class, true_rows, predicted_rows, correct, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM pr
"""

# Independent SQL (DuckDB dialect) of the four weighted metrics (one row) over ``scored(label, prediction)``.
WEIGHTED_METRICS_SQL = (
    "WITH rep AS (" + CLASS_REPORT_SQL + """)
SELECT sum(correct) / sum(true_rows) AS accuracy,
       sum(f1 * true_rows) / sum(true_rows) AS weighted_f1,
       sum(precision * true_rows) / sum(true_rows) AS weighted_precision,
       sum(recall * true_rows) / sum(true_rows) AS weighted_recall
FROM rep
"""
)
