"""Streaming jobs: files arriving out of order, stop and restart, replays."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skulens.operators import codes as C
from skulens.operators import links as L
from skulens.sources.lines import parse_link_lines
from skulens.streaming import jobs as S
from skulens.streaming.changelog import ChangeLog


def _split(path, key, parts, folder):
    table = pq.read_table(path).sort_by(key)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        f = os.path.join(folder, f"part-{i}.parquet")
        files.append((f, chunk))
    return files


def _arrive(files, folder, order):
    os.makedirs(folder, exist_ok=True)
    for i in order:
        f, chunk = files[i]
        pq.write_table(chunk, os.path.join(folder, os.path.basename(f)))


def test_host_counts_restart_equals_batch(spark, data_root):
    src = os.path.join(data_root, "sf0.01", "link_lines.parquet")
    work = tempfile.mkdtemp(prefix="skulens-stream-")
    inbox, out = os.path.join(work, "in"), os.path.join(work, "out")
    files = _split(src, "line_id", 4, inbox)
    schema = spark.read.parquet(src).schema
    _arrive(files, inbox, [2, 0])
    S._run_to_end(S.start_host_counts(spark, S.stream_files(spark, inbox, schema), out))
    _arrive(files, inbox, [3, 1])
    S._run_to_end(S.start_host_counts(spark, S.stream_files(spark, inbox, schema), out))
    got = sorted(tuple(r) for r in S.read_host_counts(spark, out).collect())
    want = sorted(tuple(r) for r in L.count_sites(parse_link_lines(spark.read.parquet(src))).collect())
    assert got == want


def test_code_dedupe_late_smaller_line_id(spark, data_root):
    src = os.path.join(data_root, "sf0.01", "code_lines.parquet")
    work = tempfile.mkdtemp(prefix="skulens-stream-")
    inbox, out = os.path.join(work, "in"), os.path.join(work, "out")
    files = _split(src, "line_id", 3, inbox)
    schema = spark.read.parquet(src).schema
    _arrive(files, inbox, [2, 1])
    S._run_to_end(S.start_code_dedupe(spark, S.stream_files(spark, inbox, schema), out))
    _arrive(files, inbox, [0])
    S._run_to_end(S.start_code_dedupe(spark, S.stream_files(spark, inbox, schema), out))
    got = sorted(tuple(r) for r in S.read_code_dedupe(spark, out).collect())
    want = sorted(tuple(r) for r in C.filter_codes(spark.read.parquet(src)).collect())
    assert got == want


def test_missing_sites_withdraws_code(spark):
    work = tempfile.mkdtemp(prefix="skulens-stream-")
    inbox, out = os.path.join(work, "in"), os.path.join(work, "out")
    os.makedirs(inbox)
    must = spark.createDataFrame([("www.must.example",)], "domain string")
    first = spark.createDataFrame([(1, "AB1234\thttps://other.example/a"), (2, "CD5678\thttps://x.example/c")], "line_id long, line string")
    later = spark.createDataFrame([(3, "AB1234\thttps://must.example/a")], "line_id long, line string")
    first.toPandas().to_parquet(os.path.join(inbox, "a.parquet"))
    S._run_to_end(S.start_missing_sites(spark, S.stream_files(spark, inbox, first.schema), must, out))
    assert sorted(r["code"] for r in S.read_missing_sites(spark, out).collect()) == ["AB1234", "CD5678"]
    later.toPandas().to_parquet(os.path.join(inbox, "b.parquet"))
    S._run_to_end(S.start_missing_sites(spark, S.stream_files(spark, inbox, first.schema), must, out))
    assert [tuple(r) for r in S.read_missing_sites(spark, out).collect()] == [("CD5678", 2, 1)]


def test_link_ingest_restart_no_double_rows(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "link_lines.parquet")
    work = tempfile.mkdtemp(prefix="skulens-stream-")
    inbox, out = os.path.join(work, "in"), os.path.join(work, "out")
    files = _split(src, "line_id", 2, inbox)
    schema = spark.read.parquet(src).schema
    _arrive(files, inbox, [1])
    S._run_to_end(S.start_link_ingest(spark, S.stream_files(spark, inbox, schema), out))
    S._run_to_end(S.start_link_ingest(spark, S.stream_files(spark, inbox, schema), out))
    _arrive(files, inbox, [0])
    S._run_to_end(S.start_link_ingest(spark, S.stream_files(spark, inbox, schema), out))
    got = S.read_link_ingest(spark, out)
    parsed = parse_link_lines(spark.read.parquet(src))
    want = parsed.filter("parts = 2").select("line_id", "code", "url", "status")
    assert got.count() == want.count() == got.select("line_id").distinct().count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert bad.count() == parsed.filter("parts <> 2").count()


def test_change_log_replay_writes_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="skulens-log-"), "log")
    schema = spark.createDataFrame([], "k string, v long").schema
    log = ChangeLog(spark, path, ["k"], schema)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    log.write(batch, 0)
    log.write(batch, 0)
    log.write(spark.createDataFrame([("a", 5)], schema), 1, deleted=F.col("v") > 4)
    assert log.read_all().count() == 3
    assert [tuple(r) for r in log.current().collect()] == [("b", 2)]


def test_stream_of_a_table_in_several_part_files(spark, data_root, tmp_path):
    """A table stored as a folder gives what its single file gives."""
    single = os.path.join(data_root, "sf0.001")
    spark.read.parquet(os.path.join(single, "link_lines.parquet")).repartition(3).write.parquet(str(tmp_path / "link_lines.parquet"))
    results = [sorted(map(tuple, S.host_counts_stream(spark, folder).collect()), key=str) for folder in (single, str(tmp_path))]
    assert results[0] and results[0] == results[1]
