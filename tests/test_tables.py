"""Feature table load modes, text sinks and the batch jobs' side effects.

Rows built inside the tests are made up for them.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from geomood import schemas
from geomood.operators.features import one_row_per_fid
from geomood.plans import jobs
from geomood.sources import sinks
from geomood.sources.feature_table import ConcurrentWrite, FeatureTable


def _features(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/post_features.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*schemas.POST_FEATURE_COLUMNS).collect())


def test_missing_table_lookup_gives_nothing(spark, workdir):
    table = FeatureTable(spark, f"{workdir}/posts", schemas.POST_FEATURE)
    assert table.lookup() is None
    assert table.create_if_missing() is True
    assert table.create_if_missing() is False
    assert table.read().count() == 0


def test_append_keeps_stored_rows_and_replace_swaps(spark, workdir, data_root):
    stored = _features(spark, data_root)
    table = jobs.post_table(spark, f"{workdir}/posts")
    table.replace(stored)
    assert _rows(table.read()) == _rows(stored)
    new = stored.limit(5)
    table.save(new, overwrite=False)
    assert table.read().count() == stored.count() + 5
    table.save(new, overwrite=True)
    assert _rows(table.read()) == _rows(new)


def test_read_days_prunes_partitions(spark, workdir, data_root):
    table = jobs.post_table(spark, f"{workdir}/posts")
    table.replace(_features(spark, data_root))
    df = table.read_days("2024-01-01", "2024-01-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    want = _features(spark, data_root).where(F.col("day").between("2024-01-01", "2024-01-31"))
    assert _rows(df) == _rows(want)


def test_upsert_one_row_per_fid_new_rows_win_and_idempotent(spark, workdir, data_root):
    stored = _features(spark, data_root)
    table = jobs.post_table(spark, f"{workdir}/posts")
    table.replace(stored)
    fids = [r.fid for r in stored.select("fid").distinct().orderBy("fid").limit(3).collect()]
    new = (one_row_per_fid(stored.where(F.col("fid").isin(fids)))
           .withColumn("text", F.lit("replaced")).withColumn("day", F.lit("2024-06-01").cast("date")))
    table.upsert(new)
    first = _rows(table.read())
    got = table.read()
    assert got.count() == got.select("fid").distinct().count()
    assert {r.fid for r in got.where(F.col("text") == "replaced").collect()} == set(fids)
    table.upsert(new)
    assert _rows(table.read()) == first


def test_upsert_leaves_untouched_days_alone(spark, workdir):
    rows = [("1", "POINT (1.0 2.0)", "2024-01-01T00:00:00.000Z", "a", "[]", "0.0", 2.0, 1.0, "2024-01-01"),
            ("2", "POINT (1.0 2.0)", "2024-01-02T00:00:00.000Z", "b", "[]", "0.0", 2.0, 1.0, "2024-01-02")]
    df = spark.createDataFrame(rows, schemas.POST_FEATURE.simpleString().replace("day:date", "day:string")) \
        .withColumn("day", F.col("day").cast("date"))
    table = jobs.post_table(spark, f"{workdir}/posts")
    table.replace(df)
    before = table.current().days
    held = sorted(os.listdir(f"{table.root}/{before['2024-01-01'][0]}"))
    table.upsert(df.where(F.col("fid") == "2").withColumn("text", F.lit("b2")))
    after = table.current().days
    assert after["2024-01-01"] == before["2024-01-01"] and after["2024-01-02"] != before["2024-01-02"]
    assert sorted(os.listdir(f"{table.root}/{after['2024-01-01'][0]}")) == held
    assert {(r.fid, r.text) for r in table.read().collect()} == {("1", "a"), ("2", "b2")}


def test_upsert_that_empties_a_day_writes_only_changed_days(spark, workdir):
    """Made-up posts: one moves to another day and leaves its own empty."""
    made = spark.createDataFrame([(str(i), "x", dt.date(2024, 1, i)) for i in range(1, 6)], "fid string, text string, day date")
    rows = made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.POST_FEATURE])
    table = jobs.post_table(spark, f"{workdir}/posts")
    table.upsert(rows)
    before = table.current()
    table.upsert(rows.where("fid = '2'").withColumn("day", F.lit(dt.date(2024, 1, 4))))
    after = table.current()
    assert {d for d in before.days if after.days.get(d) != before.days[d]} == {"2024-01-02", "2024-01-04"}
    assert "2024-01-02" not in after.days and after.unique
    assert sorted((r.fid, r.day.day) for r in table.read().collect()) == [("1", 1), ("2", 4), ("3", 3), ("4", 4), ("5", 5)]
    table.upsert(rows.where("fid = '3'").withColumn("day", F.lit(None).cast("date")))
    assert {r.fid for r in table.read().where("day is null").collect()} == {"3"}
    table.upsert(rows.where("fid = '3'"))
    assert sorted(r.fid for r in table.read().collect()) == list("12345")


def test_of_two_writers_one_fails_and_leaves_no_trace(spark, workdir, data_root, monkeypatch):
    stored = _features(spark, data_root)
    table, other = (jobs.post_table(spark, f"{workdir}/posts") for _ in range(2))
    table.replace(stored)
    write = table._write

    def interrupted(rows):
        monkeypatch.setattr(table, "_write", write)
        other.append(stored.limit(3))
        return write(rows)

    monkeypatch.setattr(table, "_write", interrupted)
    with pytest.raises(ConcurrentWrite):
        table.upsert(one_row_per_fid(stored.limit(9)))
    assert table.read().count() == stored.count() + 3
    listed = {f.split("/")[0] for held in table.current().days.values() for f in held}
    assert {f for f in os.listdir(table.root) if f.startswith("load=")} == listed
    monkeypatch.setattr(table, "_write", interrupted)
    table.append(stored.limit(2))  # rows can join whatever the other writer left
    assert table.read().count() == stored.count() + 8


def test_text_overwrite_replaces_earlier_contents(spark, workdir):
    path = f"{workdir}/out"
    spark.createDataFrame([("old",)], "line string").write.text(path)
    lines = spark.createDataFrame([("a  ",), ("a  ",), ("b",)], "line string")
    sinks.write_text_overwrite(lines, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["a  ", "a  ", "b"]


def test_text_single_file_writes_one_part_and_refuses_existing(spark, workdir):
    path = f"{workdir}/single"
    lines = spark.range(1000).select(F.col("id").cast("string").alias("line")).repartition(7)
    sinks.write_text_single_file(lines, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with pytest.raises(FileExistsError):
        sinks.write_text_single_file(lines, path)
    assert [f for f in os.listdir(path) if f.startswith("part-")] == parts


def test_weather_job_one_row_per_station_day(spark, workdir, data_root):
    weather = spark.read.parquet(f"{data_root}/odd/weather_rows.parquet")
    stations = spark.read.parquet(f"{data_root}/odd/stations.parquet")
    rejects = jobs.run_georeference_job(spark, weather, stations, f"{workdir}/wx", overwrite=True)
    assert rejects.where(~F.col("reason").isin("unknown_station", "bad_date",
                                               "missing_measure")).count() == 0
    stored = jobs.weather_table(spark, f"{workdir}/wx").read()
    assert stored.count() == stored.select("station_id", "day").distinct().count()
    jobs.run_georeference_job(spark, weather, stations, f"{workdir}/wx", overwrite=True)
    assert jobs.weather_table(spark, f"{workdir}/wx").read().count() == stored.count()


def test_compact_keeps_the_deterministic_survivor(spark, workdir, data_root):
    stored = spark.read.parquet(f"{data_root}/odd/post_features.parquet")
    table = jobs.post_table(spark, f"{workdir}/posts")
    table.replace(stored)
    table.compact()
    got = table.read()
    assert got.count() == got.select("fid").distinct().count()
    assert _rows(got) == _rows(one_row_per_fid(stored))


def test_weather_table_has_one_row_per_station_and_day(spark, workdir):
    """Made-up observations: a repeated one, and a later correction of one day."""
    table = jobs.weather_table(spark, f"{workdir}/weather")

    def rows(*found):
        values = [(s, day, dt.date.fromisoformat(day), 1.0, 2.0, "POINT (2 1)", heat, 0.0, 0.0, 0.0) for s, day, heat in found]
        return spark.createDataFrame(values, table.schema)

    def held():
        return sorted((r["station_id"], r["date"], r["max_temperature"]) for r in table.read().collect())

    table.append(rows(("a", "2024-01-01", 20.0), ("a", "2024-01-01", 21.0), ("a", "2024-01-02", 22.0), ("b", "2024-01-01", 9.0)))
    table.compact()
    assert held() == [("a", "2024-01-01", 20.0), ("a", "2024-01-02", 22.0), ("b", "2024-01-01", 9.0)]
    table.upsert(rows(("a", "2024-01-02", 30.0), ("b", "2024-01-02", 8.0)))
    assert held() == [("a", "2024-01-01", 20.0), ("a", "2024-01-02", 30.0), ("b", "2024-01-01", 9.0), ("b", "2024-01-02", 8.0)]
