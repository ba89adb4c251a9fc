import duckdb
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from aquasentry.operators import metrics


def _mllib(df, name):
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=name).evaluate(df)


@pytest.mark.parametrize("pairs", [
    [(0.0, 0.0)] * 5 + [(1.0, 0.0)] * 3 + [(1.0, 1.0)] * 2 + [(0.0, 1.0)],
    [(0.0, 0.0)] * 4 + [(1.0, 0.0)] * 3,
    [(0.0, 2.0), (1.0, 1.0), (2.0, 2.0), (2.0, 0.0), (1.0, 1.0)],
])
def test_weighted_metrics_equal_mllib(spark, pairs):
    df = spark.createDataFrame(pairs, "label double, prediction double")
    got = metrics.weighted_metrics(df).collect()[0]
    assert got.accuracy == pytest.approx(_mllib(df, "accuracy"), abs=1e-12)
    assert got.weighted_f1 == pytest.approx(_mllib(df, "f1"), abs=1e-12)
    assert got.weighted_precision == pytest.approx(_mllib(df, "weightedPrecision"), abs=1e-12)
    assert got.weighted_recall == pytest.approx(_mllib(df, "weightedRecall"), abs=1e-12)
    assert got.weighted_recall == pytest.approx(got.accuracy, abs=1e-12)
    rows = metrics.evaluate(df).collect()
    assert [r.metric for r in rows] == metrics.WEIGHTED_METRICS


def test_class_report_matches_independent_sql(spark):
    pairs = [(0.0, 0.0)] * 7 + [(1.0, 0.0)] * 2 + [(1.0, 1.0)] * 4 + [(0.0, 1.0)] * 3 + [(2.0, 0.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    got = sorted(tuple(r) for r in metrics.class_report(df).collect())
    con = duckdb.connect()
    con.sql("CREATE TABLE scored(label DOUBLE, prediction DOUBLE)")
    con.executemany("INSERT INTO scored VALUES (?, ?)", pairs)
    want = sorted(con.sql(metrics.CLASS_REPORT_SQL).fetchall())
    assert len(got) == len(want) == 3
    for g, w in zip(got, want):
        assert g[:4] == tuple(w[:4])
        assert g[4:] == pytest.approx(tuple(float(x) for x in w[4:]), abs=1e-12)
    by_class = {r[0]: r for r in got}
    assert by_class[2.0][5] == 0.0 and by_class[2.0][4] == 0.0
    for name in ("precision", "recall"):
        mllib = MulticlassClassificationEvaluator(metricName=f"{name}ByLabel", metricLabel=1.0)
        idx = 4 if name == "precision" else 5
        assert by_class[1.0][idx] == pytest.approx(mllib.evaluate(df), abs=1e-12)
