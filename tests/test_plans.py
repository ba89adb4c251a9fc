"""Physical-plan properties: the scoring paths stay narrow, JVM-side and column-pruned."""

import pytest

from aquasentry.plans import detector, reports
from aquasentry.session import run_dir
from aquasentry.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, sf001):
    unit, _ = detector.trained_detector(spark, sf001, run_dir(spark, "test_plans"))
    return unit


def test_table_scoring_is_narrow_and_pruned(spark, sf001, model):
    plan = _plan(detector.batch_scores(model, read_table(spark, sf001, "plant_readings")))
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert "sampled_at" not in plan


def test_flag_encoding_reads_only_flags(spark, sf001):
    plan = _plan(reports.run_flag_encode_lenient(spark, sf001))
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert "Treat_Level2" not in plan and "Treat_Pump3" in plan


def test_metrics_need_one_data_shuffle(spark, sf001):
    from pyspark.sql import functions as F

    from aquasentry.operators import metrics

    scored = read_table(spark, sf001, "plant_readings").where("label IS NOT NULL").withColumn(
        "prediction", F.when(F.col("Treat_Level2") > 3.0, 1.0).otherwise(0.0)
    )
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
    wide = metrics.weighted_metrics(scored)
    text = wide._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation") == 1


def test_messages_are_parsed_once(spark, sf001, model):
    from aquasentry.operators.audits import quarantine

    messages = read_table(spark, sf001, "plant_messages")
    for df in (quarantine(messages), detector.scenario_episodes(model, messages), detector.verdict_rates(model, messages)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1 and plan.count("Relation") == 1


def test_payloads_are_not_shuffled(spark, sf001):
    plan = reports.run_duplicate_payloads(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert all("value#" not in line for line in plan.splitlines() if "Aggregate" in line)


def test_header_check_does_not_shuffle_the_lines(spark, sf001):
    from aquasentry.sources import csv_landing

    lines, path = read_table(spark, sf001, "csv_lines"), run_dir(spark, "test_plans") + "/headers"
    csv_landing.process16_headers(lines).write.parquet(path)
    plan = _plan(csv_landing.ingest_process16_lines(lines, spark.read.parquet(path))[0])
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
