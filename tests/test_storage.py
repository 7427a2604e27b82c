"""The table store: versions become visible only when committed."""

import os
import tempfile

import pytest

from qalake.sources.storage import Lake, read_text, write_text


def test_uncommitted_version_is_invisible(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="qalake-store-"), "full")
    assert not lake.exists("silver", "t")
    lake.write(spark.createDataFrame([(1, "a")], "id int, v string"), "silver", "t")
    half = lake.write_version(spark.createDataFrame([(2, "b")], "id int, v string"),
                              "silver", "t")
    assert [tuple(r) for r in lake.read("silver", "t").collect()] == [(1, "a")]
    lake.commit_version(half, "silver", "t")
    assert [tuple(r) for r in lake.read("silver", "t").collect()] == [(2, "b")]
    assert lake.tables("silver") == ["t"]


def test_versions_accumulate_and_stay_readable(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="qalake-store-"), "full")
    first = lake.write(spark.createDataFrame([(1,)], "id int"), "gold", "m")
    old_reader = spark.read.parquet(first)
    lake.write(spark.createDataFrame([(5,)], "id int"), "gold", "m")
    assert old_reader.collect()[0][0] == 1
    assert lake.read("gold", "m").collect()[0][0] == 5


def test_small_files_are_never_overwritten(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="qalake-store-"), "marker.json")
    write_text(spark, path, "{}")
    assert read_text(spark, path) == "{}"
    with pytest.raises(FileExistsError):
        write_text(spark, path, "[]")
