import pytest
from pyspark.sql import functions as F

from aquasentry.profiles import PROFILES
from aquasentry.session import run_dir
from aquasentry.sources.csv_files import import_csv_files, read_csv_files


@pytest.mark.parametrize("profile", ["process16", "swat", "wadi_reduced", "wadi_full"])
def test_written_tables_read_back_typed(spark, data_root, profile):
    p = PROFILES[profile]
    table = spark.read.parquet(f"{data_root}/sf0.001/{p.table}.parquet").select(*p.readings, p.label)
    path = run_dir(spark, "test_csv_files") + "/csv"
    table.write.csv(path, header=True)
    got = read_csv_files(spark, path, profile)
    # Empty cells and texts are null; labels that are numbers become doubles.
    want = table if p.label_rule == "text" else table.withColumn(p.label, F.col(p.label).cast("double"))
    assert got.columns == [*p.readings, p.label]
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_a_wrong_header_fails_unless_unchecked(spark):
    p = PROFILES["swat"]
    columns = [*p.readings, p.label]
    swapped = [columns[1], columns[0], *columns[2:]]
    path = run_dir(spark, "test_csv_files") + "/csv"
    spark.createDataFrame([tuple(float(i) for i in range(len(columns)))], swapped).write.csv(path, header=True)
    with pytest.raises(Exception, match="header"):
        read_csv_files(spark, path, "swat").collect()
    row = read_csv_files(spark, path, "swat", check_header=False).collect()[0]
    assert list(row) == [float(i) for i in range(len(columns))]


def test_quoted_and_unusable_cells(spark):
    # Made-up lines: a comma inside quotes, a word for a number, a short line.
    lines = ['1.5,2,3,4,5,6,7,"on, off",a,b,c,d,e,f,g,0.5,1.0', "bad,2", "7"]
    path = run_dir(spark, "test_csv_files") + "/text"
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(path)
    first, second, third = read_csv_files(spark, path, "plant", header=False).collect()
    assert (first.Treat_ScenarioID, first.Treat_Pump3, first.label) == (1.5, "on, off", 1.0)
    assert (second.Treat_ScenarioID, second.Treat_Level2, second.label) == (None, 2.0, None)
    assert third.Treat_ScenarioID == 7.0


def test_files_with_another_header_are_refused_and_the_rest_load(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/swat_readings.parquet").drop("row_id", "sampled_at")
    path = f"{run_dir(spark, 'test_import')}/landing"
    good, names = rows.where("label = 0 or label is null"), rows.columns
    good.repartition(3).write.csv(path, header=True)
    rows.where("label = 1").toDF("LIT101", "FIT101", *names[2:]).write.mode("append").csv(path, header=True)
    rows.limit(5).withColumnRenamed("P101", "p101").coalesce(1).write.mode("append").csv(path, header=True)
    # Made-up files: white space around the names, and one without any rows.
    cells = ["1.5"] * 51 + ["0"]
    lines = ["", " , ".join(names), ",".join(cells), ",".join(["", "NaN", "x", *cells[3:]])]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(path)
    spark.createDataFrame([(",".join(names),)], "value string").coalesce(1).write.mode("append").text(path)
    got, refused = import_csv_files(spark, path, "swat")
    assert got.schema["label"].dataType.simpleString() == "int" and got.columns == names
    odd = got.where("FIT101 = 1.5 or isnan(LIT101) and MV101 is null and P101 = 1.5")
    assert odd.count() == 2
    rest = got.exceptAll(odd)
    assert rest.exceptAll(good).isEmpty() and good.exceptAll(rest).isEmpty()
    headers = {r.header.split(",")[0] for r in refused.collect()}
    assert headers == {"LIT101", "FIT101"} and refused.count() >= 2
    everything, refused = import_csv_files(spark, path, "swat", check_header=False)
    assert everything.count() == rows.count() + 5 + 2 and refused.isEmpty()
