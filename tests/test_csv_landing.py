import re

import pytest

from aquasentry.profiles import PLANT_COLUMNS, PLANT_FLAGS
from aquasentry.sources import csv_landing

# Made-up landed lines; the tests below also corrupt them on purpose.
PLANT_OK = "54.0,4.627,1.293,1205.3,8.94,7528.9,141,true,true,true,true,false,true,false,false,0.058,1.0"
HEADER = "DL,DP,TL,TF,TP,EL,EF,EP,CL,CPF,CVF,CP,CV,TKL,TVF,TV,label"
P16 = "304.7,17.2,378.9,1.88,55.6,450.4,3.09,96.3,610.9,1.27,1.86,139.8,159.0,726.6,0.46,219.4"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_headerless_scan_binds_by_position(spark):
    rows = [
        ("landing/plant/a.csv", 1, PLANT_OK),
        ("landing/plant/a.csv", 2, "   "),
        ("landing/plant/a.csv", 3, " 4.0 , bad ,NaN,--,#N/A,,1,x,,  TRUE ,a,b,c,d,e,0.5,0.0\r"),
        ("landing/plant/a.csv", 4, "1.0,2.0"),
        ("landing/plant/a.csv", 5, PLANT_OK + ",extra,cells"),
        ("landing/other/b.csv", 1, PLANT_OK),
    ]
    out = {r.line_no: r for r in csv_landing.scan_plant_lines(_lines(spark, rows)).collect()}
    assert sorted(out) == [1, 3, 4, 5]
    r = out[3]
    assert r.Treat_ScenarioID == 4.0 and r.Treat_Level2 is None and r.Treat_Level1 != r.Treat_Level1
    assert r.Treat_CurrentVolume is None and r.Dam_Level is None and r.Dam_CurrentVolume is None
    assert r.Treat_Pump3 == "x" and r.Treat_Pump2 is None and r.Treat_Pump1 == "TRUE" and r.label == 0.0
    assert out[4].Treat_Level2 == 2.0 and out[4].label is None
    assert out[5].label == 1.0 and out[5].Dam_Chlor_Raw == 0.058


def test_plant_ingest_quarantines_malformed_lines(spark):
    rows = [
        ("landing/plant/a.csv", 1, PLANT_OK),
        ("landing/plant/a.csv", 2, PLANT_OK.replace("4.627", "bad")),
        ("landing/plant/a.csv", 3, PLANT_OK[: PLANT_OK.rindex(",")] + ","),
        ("landing/plant/a.csv", 4, "1,2,3"),
        ("landing/plant/a.csv", 5, ""),
        ("landing/plant/a.csv", 6, PLANT_OK.replace("4.627", "")),
    ]
    good, bad = csv_landing.ingest_plant_lines(_lines(spark, rows))
    assert sorted(r.line_no for r in good.collect()) == [1, 6]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4]


def test_process16_header_check(spark):
    rows = [
        ("landing/process16/a.csv", 1, HEADER),
        ("landing/process16/a.csv", 2, P16 + ',"Normal"'),
        ("landing/process16/a.csv", 3, P16 + ", Attack"),
        ("landing/process16/a.csv", 4, ""),
        ("landing/process16/b.csv", 1, HEADER.lower()),
        ("landing/process16/b.csv", 2, P16 + ",Normal"),
    ]
    df = _lines(spark, rows)
    audit = {r.file_name: r for r in csv_landing.process16_headers(df).collect()}
    assert audit["landing/process16/a.csv"].matches and audit["landing/process16/a.csv"].data_lines == 2
    assert not audit["landing/process16/b.csv"].matches
    typed, rejected = csv_landing.ingest_process16_lines(df, csv_landing.process16_headers(df))
    labels = {r.line_no: r.label for r in typed.collect()}
    assert labels == {2: "Normal", 3: " Attack"}
    assert [r.file_name for r in rejected.collect()] == ["landing/process16/b.csv"]
    unchecked = csv_landing.scan_process16_lines(df)
    assert unchecked.count() == 3


def test_every_nonblank_line_lands_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/csv_lines.parquet")
    plant = lines.where("file_name LIKE 'landing/plant/%' AND length(trim(line)) > 0")
    good, bad = csv_landing.ingest_plant_lines(lines)
    assert good.count() + bad.count() == plant.count()
    assert csv_landing.scan_plant_lines(lines).count() == plant.count()


DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _number(cell):
    t = cell.strip()
    if t == "NaN":
        return float("nan")
    return float(t) if DECIMAL.match(t) else None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


def _python_plant(line):
    cells = line.rstrip("\r").split(",")
    row = []
    for i, name in enumerate(PLANT_COLUMNS):
        cell = cells[i] if i < len(cells) else None
        if cell is None:
            row.append(None)
        elif name in PLANT_FLAGS:
            row.append(cell.strip() or None)
        else:
            row.append(_number(cell))
    return row


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plant_scan_equals_python(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/csv_lines.parquet")
    raw = [r for r in lines.collect() if r.file_name.startswith("landing/plant/") and r.line.strip()]
    got = {(r.file_name, r.line_no): r for r in csv_landing.scan_plant_lines(lines).collect()}
    assert len(got) == len(raw)
    for r in raw:
        want = _python_plant(r.line)
        row = got[(r.file_name, r.line_no)]
        for name, w in zip(PLANT_COLUMNS, want):
            assert _same(getattr(row, name), w), (r.file_name, r.line_no, name)


def _python_process16(line):
    from aquasentry.profiles import PROCESS16_READINGS

    cells = line.rstrip("\r").split(",")
    row = [(_number(cells[i]) if i < len(cells) else None) for i in range(len(PROCESS16_READINGS))]
    label = cells[16] if len(cells) > 16 else None
    if label is not None:
        if len(label) >= 2 and label.startswith('"') and label.endswith('"'):
            label = label[1:-1]
        label = label or None
    return row + [label]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_process16_scan_equals_python(spark, data_root, folder):
    from aquasentry.profiles import PROCESS16_READINGS

    lines = spark.read.parquet(f"{data_root}/{folder}/csv_lines.parquet")
    raw = [r for r in lines.collect() if r.file_name.startswith("landing/process16/") and r.line_no > 1 and r.line.strip()]
    got = {(r.file_name, r.line_no): r for r in csv_landing.scan_process16_lines(lines).collect()}
    assert len(got) == len(raw)
    names = PROCESS16_READINGS + ["label"]
    for r in raw:
        row = got[(r.file_name, r.line_no)]
        for name, w in zip(names, _python_process16(r.line)):
            assert _same(getattr(row, name), w), (r.file_name, r.line_no, name)
