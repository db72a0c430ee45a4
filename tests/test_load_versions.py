"""Loads stored as versions: counts as the reference SQL has them, earlier versions unchanged."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck_frame

from geomood import schemas
from geomood.sources.load_versions import POST_TABLE_VERSIONS_SQL, LoadVersions

LOADS = "load bigint, table_name string, overwrite boolean"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_equal_sql(spark, workdir, data_root, folder):
    table = LoadVersions(spark, workdir, schemas.POST_FEATURE)
    loads, posts = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("post_loads", "loaded_posts"))
    table.store(loads, posts)
    assert_same_rows(table.versions(), duck_frame(f"{data_root}/{folder}", POST_TABLE_VERSIONS_SQL,
                                                  ["post_loads", "loaded_posts"]))


def _posts(spark, *rows):
    day = dt.date(2024, 1, 1)
    row = {"location": "POINT (1 2)", "timestamp": "", "tokens": "[]", "sentiment": "0.0", "lat": 2.0, "lon": 1.0, "day": day}
    plain = spark.createDataFrame([{**row, "load": load, "fid": fid, "text": text} for load, fid, text in rows],
                                  "load bigint, fid string, location string, timestamp string, text string, "
                                  "tokens string, sentiment string, lat double, lon double, day date")
    return plain


def test_later_loads_leave_versions_alone(spark, workdir):
    """Made-up loads: an append, a replacement without posts, an append after it, and a load nobody listed."""
    table = LoadVersions(spark, workdir, schemas.POST_FEATURE)
    posts = _posts(spark, (1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (4, "b", "z"), (9, "c", "lost"))
    first = spark.createDataFrame([(1, "t", False), (2, "t", None)], LOADS)
    table.store(first, posts)
    before = sorted(r["text"] for r in table.read("t", 2).collect())
    assert before == ["x", "y"]
    table.store(spark.createDataFrame([(3, "t", True), (4, "t", False)], LOADS), posts)
    table.store(first, posts)
    assert sorted(r["text"] for r in table.read("t", 2).collect()) == before
    assert [r["text"] for r in table.read("t", 4).collect()] == ["z"]
    assert [tuple(r) for r in table.versions().orderBy("version").collect()] == [
        ("t", 1, 1, 1), ("t", 2, 2, 2), ("t", 3, 3, 0), ("t", 4, 4, 1)]
