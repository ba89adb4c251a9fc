import hashlib

from pyspark.sql import functions as F

from aquasentry.functions.columns import exact_flag, keyed_bucket, lenient_flag, verdict_text


def test_flag_encodings_on_spellings(spark):
    cases = {
        "true": (1.0, 1.0), " true": (1.0, 0.0), "True": (1.0, 0.0), "TRUE": (1.0, 0.0), "1": (1.0, 0.0),
        "yes": (1.0, 0.0), "t": (1.0, 0.0), "Y": (1.0, 0.0), "true\r": (1.0, 0.0), "false": (0.0, 0.0),
        "on": (0.0, 0.0), "1.0": (0.0, 0.0), "": (0.0, 0.0), "true   x": (0.0, 0.0), None: (0.0, 0.0),
    }
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    got = {r.f: (r.l, r.e) for r in df.select("f", lenient_flag("f").alias("l"), exact_flag("f").alias("e")).collect()}
    assert got == cases


def test_verdict_text_keeps_empty_parts(spark):
    df = spark.createDataFrame([(7.0, None, 1.0), (4.0, 1.0, 0.0), (None, None, None), (float("nan"), 0.0, 1.0)],
                               "s double, l double, p double")
    got = [r.v for r in df.select(verdict_text("s", "l", "p").alias("v")).collect()]
    assert got == ["7.0,,1.0", "4.0,1.0,0.0", ",,", "NaN,0.0,1.0"]


def test_keyed_bucket_matches_md5(spark):
    keys = [0, 1, 7, 12345, 99999999, -3]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r.b for r in df.select("k", keyed_bucket("k").alias("b")).collect()}
    for k in keys:
        want = int(hashlib.md5(f"{k}:1234".encode()).hexdigest()[:8], 16) % 10000
        assert got[k] == want


def test_keyed_bucket_does_not_depend_on_partitioning(spark, sf001):
    df = spark.read.parquet(f"{sf001}/plant_readings.parquet").select("row_id")
    a = df.repartition(1).select("row_id", keyed_bucket("row_id").alias("b"))
    b = df.repartition(7).select("row_id", keyed_bucket("row_id").alias("b"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert df.select(F.col("row_id")).count() == a.count()


def test_invalid_utf8_becomes_replacement_characters(spark):
    from aquasentry.sources.messages import decode

    # Made-up byte strings with broken UTF-8 sequences.
    samples = [b"ok", b"a\xffb", b"\xe2\x82", b"\xc3\xa9t\xc3", b""]
    df = spark.createDataFrame([(s,) for s in samples], "value binary")
    got = [r.t for r in df.select(decode(F.col("value")).alias("t")).collect()]
    assert got == [s.decode("utf-8", errors="replace") for s in samples]
