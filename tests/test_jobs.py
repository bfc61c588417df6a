"""File-writing jobs and the ordered line reader."""

import glob
import os
import tempfile

import pytest

from skulens.plans import jobs
from skulens.sources.lines import read_line_files


def _read_text_dir(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_read_line_files_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="skulens-lines-")
    expected = []
    for name, n in (("b.txt", 3000), ("a.txt", 5), ("c.txt", 0)):
        lines = [f"{name}-{i}" for i in range(n)]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + ("\n" if lines else ""))
    for name in ("a.txt", "b.txt"):
        n = 5 if name == "a.txt" else 3000
        expected += [(name, i + 1, f"{name}-{i}") for i in range(n)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_line_files(spark, folder)
        rows = sorted(df.collect(), key=lambda r: r["line_id"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r["line_id"] for r in rows] == list(range(len(expected)))
    assert [(os.path.basename(r["src_file"]), r["line_no"], r["line"]) for r in rows] == expected


def test_filter_code_file_writes_new_location(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "code_lines.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="skulens-job-"), "codes")
    codes = jobs.run_filter_code_file(spark, lines, out)
    written = _read_text_dir(os.path.join(out, "list"))
    assert written == [r["code"] for r in codes.orderBy("first_line_id").collect()]
    report = spark.read.parquet(os.path.join(out, "report")).collect()[0]
    assert report["final_unique"] == len(written)
    with pytest.raises(FileExistsError):
        jobs.run_filter_code_file(spark, lines, out)


def test_clean_and_nest_files(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "image_lines.parquet"))
    out = tempfile.mkdtemp(prefix="skulens-job-")
    kept = jobs.run_clean_image_file(spark, lines, os.path.join(out, "clean"))
    written = _read_text_dir(os.path.join(out, "clean", "lines"))
    assert written == [r["line"] for r in kept.orderBy("line_id").collect()]
    again = jobs.clean_lines(kept)
    assert again.count() == kept.count()
    nested = jobs.run_nest_image_file(spark, lines, os.path.join(out, "nested"))
    assert spark.read.json(os.path.join(out, "nested")).count() == nested.count()
    with pytest.raises(ValueError):
        jobs.run_clean_image_file(spark, lines.limit(0), os.path.join(out, "empty"))


def test_image_row_file_header_and_order(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="skulens-job-"), "rows")
    rows = jobs.run_image_row_file(spark, root, out)
    written = _read_text_dir(out)
    assert written[0] == "SKU\tName\tImage_URL"
    assert len(written) == rows.count() + 1


def test_publish_images_and_product_table(spark):
    lines = spark.createDataFrame(
        [(1, "AB-1\tx\thttp://i/ab-1.jpg"), (2, "AB-1\tx\thttp://i/ab-1-b.jpg"), (3, "CD-2\tx\thttp://i/cd-2.jpg")],
        "line_id long, line string")
    docs = spark.createDataFrame(
        [(1, "a", '[{"sku": "AB-1", "images": ["http://i/old.jpg", "http://i/ab-1.jpg"]}, {"sku": "EF-3", "images": ["e"]}]'),
         (2, "b", "[cut off")], "doc_id long, path string, body string")
    root, out = tempfile.mkdtemp(prefix="skulens-release-"), tempfile.mkdtemp(prefix="skulens-job-")
    lines.write.parquet(os.path.join(root, "image_lines.parquet"))
    docs.write.parquet(os.path.join(root, "image_docs.parquet"))
    merged = jobs.run_publish_images(spark, root, os.path.join(out, "release"))
    assert sorted(map(tuple, merged.collect())) == [
        ("AB-1", ["http://i/old.jpg", "http://i/ab-1.jpg", "http://i/ab-1-b.jpg"], ["http://i/ab-1-b.jpg"], ["http://i/old.jpg"], "grown"),
        ("CD-2", ["http://i/cd-2.jpg"], ["http://i/cd-2.jpg"], [], "new"),
        ("EF-3", ["e"], [], ["e"], "same"),
    ]
    assert [r["doc_id"] for r in spark.read.parquet(os.path.join(out, "release", "bad_documents")).collect()] == [2]

    jobs.run_merge_product_table(spark, None, docs, os.path.join(out, "one"))
    later = spark.createDataFrame([(3, "c", '[{"sku": "ef-3", "images": ["f", "e"]}]')], docs.schema)
    table = jobs.run_merge_product_table(spark, os.path.join(out, "one", "products"), later, os.path.join(out, "two"))
    assert sorted(map(tuple, table.collect())) == [
        ("AB-1", ["http://i/old.jpg", "http://i/ab-1.jpg"], 1), ("EF-3", ["e", "f"], 2)]


def test_malformed_link_lines_are_set_aside(spark):
    root, out = tempfile.mkdtemp(prefix="skulens-links-"), tempfile.mkdtemp(prefix="skulens-job-")
    rows = [(1, "a", 1, "AB-1\thttp://x"), (2, "a", 2, "no tab"), (3, "a", 3, " "), (4, "b", 1, "CD-2 http://y")]
    spark.createDataFrame(rows, "line_id long, src_file string, line_no long, line string") \
        .write.parquet(os.path.join(root, "link_lines.parquet"))
    jobs.run_validate_link_files(spark, root, os.path.join(out, "checked"))
    malformed = spark.read.parquet(os.path.join(out, "checked", "malformed"))
    assert sorted(map(tuple, malformed.collect())) == [("a", 2, "no tab"), ("b", 1, "CD-2 http://y")]


def test_audit_and_nesting_fail_without_rows(spark):
    out = tempfile.mkdtemp(prefix="skulens-job-")
    docs = spark.createDataFrame([], "doc_id long, path string, body string")
    with pytest.raises(ValueError):
        jobs.run_nested_output_audit(spark, docs, os.path.join(out, "audit"))
    with pytest.raises(ValueError):
        jobs.run_nest_image_file(spark, spark.createDataFrame([], "line_id long, line string"), os.path.join(out, "nested"))
