"""Replacing a table in place: readers, killed writers and missing input."""

import os

import pytest

from skulens.plans.codes import replace_code_list, run_replace_code_list
from skulens.sources.versions import MARK, read_in_force, replace_table


def codes(df):
    return [r["code"] for r in df.orderBy("position").collect()]


def table(spark, *values):
    return spark.createDataFrame(list(enumerate(values, 1)), "position long, code string")


def test_readers_find_a_whole_version(spark, tmp_path):
    address = str(tmp_path / "list")
    with pytest.raises(FileNotFoundError):
        read_in_force(spark, address)
    replace_table(table(spark, "a", "b"), address)
    reader = read_in_force(spark, address)
    replace_table(read_in_force(spark, address).filter("code = 'b'"), address)  # reads what it replaces
    assert codes(reader) == ["a", "b"]
    assert codes(read_in_force(spark, address)) == ["b"]


def test_a_killed_writer_leaves_the_old_version(spark, tmp_path):
    address = str(tmp_path / "list")
    replace_table(table(spark, "old"), address)
    # Two writers that were killed: while writing, and before the version was marked.
    os.makedirs(f"{address}/version-0000000002/_temporary")
    table(spark, "lost").write.parquet(f"{address}/version-0000000003")
    assert codes(read_in_force(spark, address)) == ["old"]
    replace_table(table(spark, "new"), address)
    assert codes(read_in_force(spark, address)) == ["new"]
    assert os.path.exists(f"{address}/version-0000000004/{MARK}")


def test_code_list_is_replaced_by_its_filtered_form(spark, tmp_path):
    lines = [(3, "f", 1, " AB\t1234567 "), (1, "f", 2, "letters"), (2, "f", 3, "ab-1234567"), (4, "f", 4, "ab-1234567"), (9, "f", 5, "CD-3456789-XL")]
    spark.createDataFrame(lines, "line_id long, src_file string, line_no long, raw string").write.parquet(str(tmp_path / "in" / "code_lines.parquet"))
    got = [tuple(r) for r in replace_code_list(spark, str(tmp_path / "in")).orderBy("position").collect()]
    assert got == [(1, "ab-1234567"), (2, "AB\t1234567"), (3, "CD-3456789")]
    address = str(tmp_path / "list")
    replace_table(table(spark, "old"), address)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_replace_code_list(spark, str(tmp_path / "nowhere"), address)
    assert codes(read_in_force(spark, address)) == ["old"]
