from pyspark.sql import functions as F

from aquasentry.session import run_dir
from aquasentry.sources.sinks import land_messages, read_index, read_topics, write_index, write_messages


def test_index_write_replaces_contents(spark):
    root = run_dir(spark, "test_index")
    first = spark.range(10).withColumn("doc", F.lit("first"))
    second = spark.range(3).withColumn("doc", F.lit("second"))
    write_index(first, "plant_docs", "parquet", root)
    write_index(second, "plant_docs", "parquet", root)
    back = read_index(spark, "plant_docs", "parquet", root)
    assert sorted(r.id for r in back.collect()) == [0, 1, 2]
    assert {r.doc for r in back.collect()} == {"second"}


def test_topics_written_in_one_pass_and_pruned_on_read(spark):
    root = run_dir(spark, "test_topics")
    msgs = spark.range(100).select(
        F.when(F.col("id") % 3 == 0, "anomaly").otherwise("normal").alias("topic"), F.col("id").cast("string").alias("value")
    )
    write_messages(msgs, "parquet", root)
    both = read_topics(spark, "parquet", root)
    assert both.count() == 100
    anomalies = read_topics(spark, "parquet", root, ["anomaly"])
    assert anomalies.count() == 34


def test_incomplete_index_version_is_never_read(spark):
    root = run_dir(spark, "test_index_versions")
    write_index(spark.range(5).withColumn("doc", F.lit("done")), "plant_docs", "parquet", root)
    # A newer version folder without a success marker, as a write that died half-way leaves it.
    spark.range(2).withColumn("doc", F.lit("partial")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/plant_docs/version=99999999999999999999-dead")
    back = read_index(spark, "plant_docs", "parquet", root)
    assert back.count() == 5 and {r.doc for r in back.collect()} == {"done"}


def test_landed_files_do_not_grow_with_the_tasks_that_write_them(spark):
    root = run_dir(spark, "test_landing")
    messages = spark.range(0, 4000, 1, 40).selectExpr("CAST(id % 5 AS INT) AS partition", "id AS offset", "encode(CAST(id AS STRING), 'UTF-8') AS value")
    land_messages(messages, root, "telemetry")
    landed = spark.read.parquet(root)
    assert len(landed.inputFiles()) == 5
    assert sorted(r.offset for r in landed.select("offset").collect()) == list(range(4000))
