import math
import re

import pytest

from aquasentry.operators import latency
from aquasentry.operators.progress import dedup_progress, progress_latency_report, progress_table

PATTERN = re.compile(r"^Batch ID: ([0-9]+), Trigger Execution: (-?[0-9]+) ms$")


def _brute(rows):
    """Per file: (runs, kept values) computed line by line."""
    files = {}
    for f, n, line in sorted(rows, key=lambda r: (r[0], r[1])):
        runs, kept, prev = files.setdefault(f, [0, [], None])
        m = PATTERN.match(line.strip())
        if not m:
            continue
        b, t = int(m.group(1)), int(m.group(2))
        start = prev is None or b <= prev
        files[f][2] = b
        if start:
            files[f][0] += 1
        elif t >= 10 and t != -1:
            files[f][1].append(t)
    return files


def _median(v):
    v = sorted(v)
    n = len(v)
    return (v[(n - 1) // 2] + v[n // 2]) / 2


def _p95(v):
    v = sorted(v)
    return v[math.ceil(0.95 * len(v)) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_line_by_line(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/latency_log_lines.parquet")
    want = _brute([tuple(r) for r in lines.collect()])
    got = {r.file_name: r for r in latency.latency_log_report(lines).collect()}
    assert got.keys() == want.keys()
    for f, (runs, kept, _) in want.items():
        r = got[f]
        assert r.runs == runs and r.n == len(kept)
        if kept:
            assert r.mean_ms == pytest.approx(sum(kept) / len(kept))
            assert r.median_ms == pytest.approx(_median(kept))
            assert r.p95_ms == _p95(kept) and r.min_ms == min(kept) and r.max_ms == max(kept)
        else:
            assert r.mean_ms is None and r.p95_ms is None


def test_blocked_run_detection_equals_whole_file(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/latency_log_lines.parquet")
    parsed = latency.parse_log_lines(lines)
    small = latency.mark_runs(parsed, block_lines=3).select("file_name", "line_no", "run_start")
    whole = latency.mark_runs(parsed, block_lines=10**9).select("file_name", "line_no", "run_start")
    assert small.exceptAll(whole).count() == 0 and small.count() == lines.count()


def test_approximate_quantiles_are_within_rank_error(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/latency_log_lines.parquet")
    want = _brute([tuple(r) for r in lines.collect()])
    for r in latency.latency_quantiles_approx(lines).collect():
        kept = sorted(want[r.file_name][1])
        n = len(kept)
        assert r.n == n and r.p50_ms <= r.p95_ms <= r.p99_ms
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(kept) if x == v]
            assert any(abs(k - exact) <= 0.01 * n + 1 for k in ranks)


def test_progress_dedup_prefers_events_with_input(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.01/query_progress.parquet")
    records = [r.asDict() for r in progress_table(events).collect()]
    best = {}
    for r in records:
        key = (r["query_id"], r["run_id"], r["batch_id"])
        rank = (0 if r["num_input_rows"] > 0 else 1, r["event_ts"], r["trigger_ms"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    got = {(r.query_id, r.run_id, r.batch_id): r.asDict() for r in dedup_progress(progress_table(events)).collect()}
    assert got.keys() == best.keys()
    for k, (_, r) in best.items():
        assert got[k] == r
    report = {(r.query_id, r.run_id): r for r in progress_latency_report(dedup_progress(progress_table(events))).collect()}
    for (q, run), r in report.items():
        kept = [v["trigger_ms"] for (qq, rr, _), (_, v) in best.items() if qq == q and rr == run
                and v["num_input_rows"] > 0 and v["trigger_ms"] != -1]
        assert r.batches == len(kept)
        if kept:
            assert r.p95_ms == _p95(kept) and r.median_ms == pytest.approx(_median(kept))


def test_progress_log_files_one_per_run(spark, data_root):
    import glob

    from aquasentry.operators.progress import progress_log_lines, write_log_files
    from aquasentry.session import run_dir

    events = spark.read.parquet(f"{data_root}/sf0.01/query_progress.parquet")
    lines = progress_log_lines(dedup_progress(progress_table(events)))
    path = run_dir(spark, "test_logs")
    write_log_files(lines, path)
    runs = {(r.query_id, r.run_id) for r in lines.select("query_id", "run_id").distinct().collect()}
    local = path.replace("file:", "")
    files = [f for f in glob.glob(f"{local}/query_id=*/run_id=*/part-*") if not f.endswith(".crc")]
    assert len(files) == len(runs)
    back = latency.scan_log_lines(spark.read.text(path).selectExpr("'x' AS file_name", "0L AS line_no", "value AS line"))
    assert back.count() == lines.count()


def test_log_files_read_back_to_the_same_report(spark, data_root):
    from aquasentry.session import run_dir
    from aquasentry.sources.logs import read_latency_logs

    lines = spark.read.parquet(f"{data_root}/sf0.01/latency_log_lines.parquet")
    path = run_dir(spark, "test_log_files")
    lines.repartition("file_name").sortWithinPartitions("line_no").select("file_name", "line").write.partitionBy(
        "file_name"
    ).text(path)
    cols = ["file_name", "runs", "n", "mean_ms", "median_ms", "p95_ms", "min_ms", "max_ms"]
    want = sorted(tuple(r) for r in latency.latency_log_report(lines).select(*cols).collect())
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split_bytes in ("134217728", "256"):
            # Small splits cut every file into many tasks; line order must survive that.
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
            back = read_latency_logs(spark, path, name_col="file_name")
            assert back.count() == lines.count()
            got = sorted(tuple(r) for r in latency.latency_log_report(back).select(*cols).collect())
            assert got == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
