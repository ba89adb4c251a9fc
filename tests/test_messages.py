import json

import pytest

from pyspark.sql import functions as F

from aquasentry.profiles import PLANT_COLUMNS, PLANT_FLAGS
from aquasentry.sources.messages import parsed_messages, to_messages

# A made-up plant snapshot for the tests below.
GOOD = {
    "Treat_ScenarioID": 7.0, "Treat_Level2": 2.3, "Treat_Level1": 1.1, "Treat_CurrentVolume": 1000.2,
    "Dam_Level": 11.4, "Dam_CurrentVolume": 9581.4, "Treat_PumpFlowLiterMin": 120.6, "Treat_Pump3": "false",
    "Treat_Pump2": "false", "Treat_Pump1": "true", "Treat_LimitSwitch1": "false", "Dam_Pump3": "false",
    "Dam_Pump2": "true", "Dam_Pump1": "true", "Dam_LimitSwitch": "false", "Dam_Chlor_Raw": 0.7, "label": 0.0,
}


def _msgs(spark, payloads):
    rows = [(i, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "offset bigint, value binary").withColumn("partition", F.lit(0))


def test_parse_outcomes(spark):
    quoted = dict(GOOD, Treat_Level2="2.3")
    wrong_case = {("treat_level1" if k == "Treat_Level1" else k): v for k, v in GOOD.items()}
    boolean_flag = dict(GOOD, Treat_Pump3=True)
    no_label = {k: v for k, v in GOOD.items() if k != "label"}
    # Made-up payloads, several deliberately broken.
    payloads = [
        json.dumps(GOOD), None, "", "not json", json.dumps(GOOD)[:40], json.dumps([GOOD]),
        json.dumps(quoted), json.dumps(wrong_case), json.dumps(boolean_flag), json.dumps(no_label),
        json.dumps(dict(GOOD, extra=1)),
    ]
    got = {r.offset: r for r in parsed_messages(_msgs(spark, payloads)).collect()}
    outcomes = [got[i].outcome for i in range(len(payloads))]
    assert outcomes == ["valid", "empty", "empty", "corrupt", "corrupt", "corrupt", "missing_reading",
                        "missing_reading", "valid", "valid", "valid"]
    assert got[8].Treat_Pump3 == "true" and got[9].label is None
    assert got[6].Treat_Level2 is None and got[6].Treat_Level1 == 1.1


def test_to_messages_round_trip(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/plant_readings.parquet")
    msgs = to_messages(readings).withColumn("value", F.col("value").cast("binary"))
    msgs = msgs.withColumn("partition", F.lit(0)).withColumnRenamed("row_id", "offset")
    back = parsed_messages(msgs).select(F.col("offset").alias("row_id"), *PLANT_COLUMNS)
    want = readings.select(
        "row_id", *[F.col(c) if c in PLANT_FLAGS else F.when(~F.isnan(c), F.col(c)).alias(c) for c in PLANT_COLUMNS]
    )
    assert back.count() == readings.count()
    assert back.exceptAll(want).count() == 0


def _python_outcome(payload):
    """Classify one payload with Python's own JSON parser, field by field."""
    from aquasentry.profiles import PLANT_ANALOGS, PLANT_FLAGS

    if payload is None or len(payload) == 0:
        return "empty", None
    try:
        obj = json.loads(payload.decode("utf-8", errors="replace"))
    except ValueError:
        return "corrupt", None
    if not isinstance(obj, dict):
        return "corrupt", None
    vals = {}
    for c in PLANT_COLUMNS:
        v = obj.get(c)
        if c in PLANT_FLAGS:
            if v is None or isinstance(v, str):
                vals[c] = v
            else:
                vals[c] = "true" if v is True else "false" if v is False else json.dumps(v)
        else:
            vals[c] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    missing = any(vals[c] is None for c in PLANT_ANALOGS)
    return ("missing_reading" if missing else "valid"), vals


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsing_equals_python_json(spark, data_root, folder):
    msgs = spark.read.parquet(f"{data_root}/{folder}/plant_messages.parquet")
    raw = {(r.partition, r.offset): r.value for r in msgs.select("partition", "offset", "value").collect()}
    got = {(r.partition, r.offset): r for r in parsed_messages(msgs).collect()}
    assert got.keys() == raw.keys()
    for key, payload in raw.items():
        outcome, vals = _python_outcome(payload)
        row = got[key]
        assert row.outcome == outcome, key
        if vals:
            for c in PLANT_COLUMNS:
                assert getattr(row, c) == vals[c], (key, c)


def test_only_one_strict_json_object_is_valid(spark):
    from aquasentry.profiles import PLANT_ANALOGS

    # Made-up payloads: one sound record, and ways to break it.
    whole = "{" + ", ".join(f'"{c}": 1.5' for c in PLANT_ANALOGS) + "}"
    first = f'"{PLANT_ANALOGS[0]}": 1.5'
    cases = {
        whole: "valid", whole.replace(first, first[:-3] + "NaN"): "corrupt", whole.replace(first, first[:-3] + '"NaN"'): "missing_reading",
        whole.replace('"', "'"): "corrupt", whole + " tail": "corrupt", whole + whole: "corrupt", f"[{whole}]": "corrupt", whole[:-1]: "corrupt", "": "empty",
        whole + "}": "corrupt", whole + "} trailing": "corrupt", whole + ',"x":{"b":2}': "corrupt", whole + ',"r":{}': "corrupt",
        whole + "]} trailing": "corrupt", f"{whole},{whole}": "corrupt", whole + ',{"_hash":1}]}': "corrupt", "null": "corrupt", "1": "corrupt",
        "{}": "missing_reading", f" {whole}\n": "valid", whole[:-1] + ', "_hash": 5, "r": [1]}': "valid",
    }
    rows = spark.createDataFrame([(i, i, bytearray(t.encode())) for i, t in enumerate(cases)], "partition int, offset long, value binary")
    found = [r.outcome for r in parsed_messages(rows).orderBy("offset").collect()]
    assert found == list(cases.values())
