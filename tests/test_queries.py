"""Whole-table checks of jobs against brute-force recomputation, round trips and laws."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aquasentry.plans import detector, reports
from aquasentry.profiles import PLANT_ANALOGS, SWAT_READINGS


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return spark.read.parquet(f"{sf001}/plant_readings.parquet")


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_payload_equals_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    msgs = spark.read.parquet(f"{path}/plant_messages.parquet").collect()
    want = {(m.partition, m.offset): (None if m.value is None else bytes(m.value).decode("utf-8", errors="replace")) for m in msgs}
    got = {(r.partition, r.offset): r.text for r in reports.run_decode_payload(spark, path).collect()}
    assert got == want


def test_sql_view_returns_the_table(spark, sf001, readings):
    out = reports.run_sql_view(spark, sf001)
    assert out.columns == readings.columns
    assert out.count() == readings.count()
    assert out.exceptAll(readings).count() == 0


def test_drop_incomplete_equals_python(spark, sf001):
    swat = spark.read.parquet(f"{sf001}/swat_readings.parquet")
    want = sum(1 for r in swat.collect() if not any(_missing(r[c]) for c in SWAT_READINGS))
    out = reports.run_drop_incomplete(spark, sf001)
    assert out.count() == want and out.columns == swat.columns


def test_feature_arrays(spark, sf001, readings):
    keep = reports.run_assemble_keep(spark, sf001)
    assert keep.count() == readings.count()
    assert keep.where(F.size("features") != 15).count() == 0
    strict = reports.run_assemble_strict(spark, sf001)
    complete = readings.where(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in PLANT_ANALOGS)).count()
    assert strict.count() == complete
    assert strict.where(F.exists("features", lambda x: F.isnan(x))).count() == 0


def test_strict_assembly_refuses_missing_values(spark):
    from aquasentry.operators.prepare import assemble

    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0)], "a double, b double")
    with pytest.raises(Exception):
        assemble(df, ["a", "b"], invalid="error").collect()


def test_unkeyed_split_share(spark, sf001, readings):
    out = reports.run_random_split_unkeyed(spark, sf001)
    n = readings.count()
    test_share = out.where("part = 'test'").count() / n
    assert out.count() == n
    assert abs(test_share - 0.2) <= 3 * math.sqrt(0.16 / n) + 1 / n


def test_duplicate_payloads_equal_python(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/plant_messages.parquet").collect()
    counts = Counter(bytes(m.value) for m in msgs if m.value)  # an empty payload is no redelivery
    want = sorted(c for c in counts.values() if c > 1)
    got = sorted(r.copies for r in reports.run_duplicate_payloads(spark, sf001).collect())
    assert got == want


def test_invalid_share_accounts_for_every_message(spark, sf001):
    out = reports.run_invalid_share(spark, sf001).collect()
    total = spark.read.parquet(f"{sf001}/plant_messages.parquet").count()
    assert sum(r.messages for r in out) == total
    assert sum(r.invalid for r in out) == reports.run_quarantine_invalid_messages(spark, sf001).count()


def test_score_and_index_documents(spark, sf001, readings):
    docs = detector.run_score_and_index(spark, sf001)
    assert docs.count() == readings.count()
    incomplete = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in PLANT_ANALOGS)
    assert docs.where(f"({incomplete}) <> (prediction IS NULL)").count() == 0
    assert {f.name for f in docs.schema.fields} >= {"row_id", "sampled_at", "Treat_Pump3Index", "prediction"}
    assert not any(c in docs.columns for c in ("features", "rawPrediction", "probability"))


def test_fit_scoring_unit_reloads_identically(spark, sf001):
    out = detector.run_fit_scoring_unit(spark, sf001)
    assert out.where("NOT (prediction <=> prediction_reloaded)").count() == 0
    assert out.where("prediction IS NULL").count() > 0


def test_scenario_report_covers_test_rows(spark, sf001, readings):
    from aquasentry.operators.prepare import split_keyed

    out = detector.run_scenario_report(spark, sf001).collect()
    test_rows = split_keyed(detector.labelled_complete(readings), "row_id", 0.8).where("part = 'test'").count()
    assert sum(r.rows for r in out) == test_rows
    assert all(r.found <= r.attacks for r in out)


def test_daily_quality_covers_scored_test_rows(spark, sf001, readings):
    from aquasentry.operators.prepare import split_keyed

    out = detector.run_daily_quality(spark, sf001).collect()
    test_rows = split_keyed(detector.labelled_complete(readings), "row_id", 0.8).where("part = 'test'").count()
    assert sum(r.rows for r in out) == test_rows
    assert all(0.0 <= r.accuracy <= 1.0 for r in out)
    assert len({r.day for r in out}) == len(out)


def test_threshold_sweep_is_monotone(spark, sf001):
    rows = sorted(detector.run_threshold_sweep(spark, sf001).collect(), key=lambda r: r.threshold)
    assert len(rows) == len(detector.SWEEP_THRESHOLDS)
    for a, b in zip(rows, rows[1:]):
        assert a.found >= b.found and a.false_alarms >= b.false_alarms
    assert all(0.0 <= r.attack_recall <= 1.0 for r in rows)


def test_verdict_rates_add_up_to_backfill(spark, sf001):
    rates = detector.run_verdict_rates(spark, sf001)
    backfill = detector.run_backfill_verdicts(spark, sf001)
    got = {r.topic: r.n for r in rates.groupBy("topic").agg(F.sum("messages").alias("n")).collect()}
    want = {r.topic: r["count"] for r in backfill.groupBy("topic").count().collect()}
    assert got == want


def test_scenario_episodes_equal_python(spark, sf001):
    from aquasentry.plans.detector import EPISODE_GAP_MINUTES, scenario_episodes, trained_detector
    from aquasentry.session import run_dir
    from aquasentry.sources.messages import parsed_messages
    from aquasentry.operators import models

    model, _ = trained_detector(spark, sf001, run_dir(spark, "test_episodes"))
    msgs = spark.read.parquet(f"{sf001}/plant_messages.parquet")
    got = sorted((r.Treat_ScenarioID, r.first_seen, r.last_seen, r.messages) for r in scenario_episodes(model, msgs).collect())
    scored = models.score(model, parsed_messages(msgs, keep=("partition", "offset", "timestamp")))
    rows = scored.where("outcome = 'valid' AND prediction IS NOT NULL AND prediction <> 0.0 AND Treat_ScenarioID IS NOT NULL")
    by = {}
    for r in rows.select("Treat_ScenarioID", "timestamp").collect():
        by.setdefault(r.Treat_ScenarioID, []).append(r.timestamp)
    want = []
    gap = EPISODE_GAP_MINUTES * 60
    for sid, times in by.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                want.append((sid, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((sid, start, prev, n))
    assert got == sorted(want)


def test_a_lower_threshold_finds_more_anomalies(spark, sf001):
    from aquasentry.operators.verdicts import ANOMALY_TOPIC

    alerts, verdicts = detector.run_backfill_alerts(spark, sf001), detector.run_backfill_verdicts(spark, sf001)
    found, usual = (x.where(F.col("topic") == ANOMALY_TOPIC).select("partition", "offset") for x in (alerts, verdicts))
    assert alerts.count() == verdicts.count()
    assert usual.exceptAll(found).isEmpty() and found.count() > usual.count()


def test_published_readings_read_back(spark, sf001, readings):
    from aquasentry.profiles import plant_schema

    back = reports.run_publish_telemetry_json(spark, sf001).select("row_id", F.from_json("value", plant_schema()).alias("r")).select("row_id", "r.*")
    want = readings.select(*[F.nullif(F.col(c), F.lit(float("nan"))).alias(c) if t == "double" else F.col(c) for c, t in readings.select(back.columns).dtypes])
    assert back.count() == want.count() and back.exceptAll(want).isEmpty()


def test_prediction_view_packs_features(spark):
    from aquasentry.operators.verdicts import prediction_view

    df = spark.createDataFrame([(1, 2.0, None, 1, 0.0)], "row_id long, a double, b double, label int, prediction double")
    row = prediction_view(df, features=["a", "b"]).collect()[0]
    assert (row.row_id, row.features[0], row.label, row.prediction) == (1, 2.0, 1.0, 0.0) and math.isnan(row.features[1])


def test_spelling_ranks_span_blocks(spark):
    from aquasentry.operators.audits import flag_ranks

    # Made-up spellings, many with equal counts.
    rows = [(f"v{i % 300:03d}", "on" if i % 3 else None) for i in range(1000)]
    got = {(r.column_name, r.value): (r.rows, r.rank) for r in flag_ranks(spark.createDataFrame(rows, "a string, b string"), ["a", "b"]).collect()}
    counts = sorted(Counter(a for a, _ in rows).items(), key=lambda x: (-x[1], x[0]))
    assert got == {("a", v): (n, float(i)) for i, (v, n) in enumerate(counts)} | {("b", "on"): (666, 0.0)}
