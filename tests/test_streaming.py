"""Streaming: same answers as batch, restarts without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from geomood import schemas
from geomood.operators import corpus, statuses as st
from geomood.plans import jobs
from geomood.streaming import statuses as ss
from geomood.streaming.earliest import PARTS


def _write_feed(spark, statuses, folder, n_files):
    """Statuses as JSON files in arrival order with increasing modification times."""
    names = []
    ordered = statuses.orderBy("received_at", "id").collect()
    size = (len(ordered) + n_files - 1) // n_files
    os.makedirs(folder, exist_ok=True)
    for i in range(n_files):
        chunk = ordered[i * size:(i + 1) * size]
        if not chunk:
            break
        part = f"{folder}/_tmp{i}"
        (spark.createDataFrame(chunk, schemas.STATUS).coalesce(1).write
         .option("timestampFormat", schemas.JSON_TIMESTAMP_WRITE).json(part))
        src = [f for f in os.listdir(part) if f.startswith("part-")][0]
        name = f"{i:03d}.json"
        os.rename(f"{part}/{src}", f"{folder}/{name}")
        os.utime(f"{folder}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return names


def _statuses(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/statuses.parquet")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_enrich_equals_batch(spark, workdir, data_root):
    statuses = _statuses(spark, data_root)
    _write_feed(spark, statuses, f"{workdir}/feed", 3)
    stream = ss.read_status_stream(spark, f"{workdir}/feed", max_files_per_trigger=1)
    _run(ss.start_file_sink(ss.enrich_stream(stream), f"{workdir}/out", f"{workdir}/chk",
                            available_now=True))
    got = spark.read.schema(schemas.POST).parquet(f"{workdir}/out")
    want = corpus.enrich(st.posts_from_statuses(statuses))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_post_table_stream_survives_restart(spark, workdir, data_root):
    statuses = _statuses(spark, data_root)
    feed = f"{workdir}/feed"
    rows = statuses.orderBy("received_at", "id").collect()
    half = len(rows) // 2
    first, rest = rows[:half], rows[half:]
    _write_feed(spark, spark.createDataFrame(first, schemas.STATUS), feed, 2)
    table = jobs.post_table(spark, f"{workdir}/posts")

    def run():
        stream = ss.read_status_stream(spark, feed, max_files_per_trigger=1)
        _run(ss.start_post_table_job(stream, table, f"{workdir}/chk", available_now=True))

    run()
    later = f"{workdir}/later"
    _write_feed(spark, spark.createDataFrame(rest, schemas.STATUS), later, 2)
    for i, name in enumerate(sorted(os.listdir(later))):
        if name.endswith(".json"):
            os.rename(f"{later}/{name}", f"{feed}/9{name}")
            os.utime(f"{feed}/9{name}", (1_800_000_000 + i, 1_800_000_000 + i))
    run()
    got = table.read()
    geotagged = statuses.where(st.is_geotagged())
    assert got.count() == got.select("fid").distinct().count()
    assert got.count() == geotagged.select("id").distinct().count()


def test_latest_mode_keeps_only_last_batch(spark, workdir, data_root):
    statuses = _statuses(spark, data_root)
    names = _write_feed(spark, statuses, f"{workdir}/feed", 3)
    previews = []
    stream = ss.read_status_stream(spark, f"{workdir}/feed", max_files_per_trigger=1)
    _run(ss.start_report_job(stream, f"{workdir}/out", f"{workdir}/chk", mode="latest",
                             preview=previews.append, available_now=True))
    assert len(previews) == len(names)
    assert all(len(p) <= 10 for p in previews)
    last = spark.read.json(f"{workdir}/feed/{names[-1]}", schema=schemas.STATUS)
    out = spark.read.text(f"{workdir}/out").where(F.col("value").startswith("ID:")).count()
    assert out == last.where(st.is_geotagged()).count()


def test_dedup_keeps_the_earliest_of_one_batch(spark, workdir, data_root):
    """Every id is delivered twice, spread over several files that one batch reads."""
    early = st.first_deliveries(_statuses(spark, data_root))
    late = early.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 10 MINUTES"))
    _write_feed(spark, early.unionByName(late), f"{workdir}/feed", 5)
    stream = ss.read_status_stream(spark, f"{workdir}/feed")
    _run(ss.start_dedup_job(stream, f"{workdir}/out", f"{workdir}/chk", available_now=True))
    got = spark.read.schema(schemas.STATUS).parquet(f"{workdir}/out")
    assert got.exceptAll(early).count() == 0 and early.exceptAll(got).count() == 0


def test_dedup_across_batches(spark, workdir, data_root):
    statuses = _statuses(spark, data_root)
    _write_feed(spark, statuses, f"{workdir}/feed", 3)
    stream = ss.read_status_stream(spark, f"{workdir}/feed", max_files_per_trigger=1)
    _run(ss.start_dedup_job(stream, f"{workdir}/out", f"{workdir}/chk", available_now=True))
    got = spark.read.schema(schemas.STATUS).parquet(f"{workdir}/out")
    first = st.first_deliveries(statuses)
    # Every first delivery is present; any extra row is a repeat arriving over an hour later.
    assert first.exceptAll(got).count() == 0
    extra = got.exceptAll(first).alias("e").join(
        first.alias("f"), "id").where(
        F.col("e.received_at") <= F.col("f.received_at") + F.expr("INTERVAL 1 HOUR"))
    assert extra.count() == 0


def test_dedup_forgets_ids_after_the_delay(spark, workdir, data_root):
    """One made-up status delivered again after 30, 70 and 75 minutes, while the stream goes on for a day."""
    one = _statuses(spark, data_root).limit(1)
    at = one.first().received_at
    later = [0, 30, 70, 75, *range(180, 1500, 60)]
    for i, minutes in enumerate(later):
        made = one if minutes < 100 else one.withColumn("id", F.lit(minutes).cast("long"))
        made = made.withColumn("received_at", F.lit(at + dt.timedelta(minutes=minutes)))
        _write_feed(spark, made, f"{workdir}/feed-{i}", 1)
        os.makedirs(f"{workdir}/feed", exist_ok=True)
        os.rename(f"{workdir}/feed-{i}/000.json", f"{workdir}/feed/{i:03d}.json")
        os.utime(f"{workdir}/feed/{i:03d}.json", (1_700_000_000 + i, 1_700_000_000 + i))
    stream = ss.read_status_stream(spark, f"{workdir}/feed", max_files_per_trigger=1)
    query = ss.start_dedup_job(stream, f"{workdir}/out", f"{workdir}/chk", available_now=True)
    _run(query)
    got = spark.read.schema(schemas.STATUS).parquet(f"{workdir}/out").where(F.col("id") == one.first().id)
    assert sorted((r.received_at - at).total_seconds() / 60 for r in got.collect()) == [0, 70]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 12


def test_dedup_stores_ids_together(spark, workdir, data_root):
    """Thousands of ids that arrive at one made-up time take a bounded number of state rows."""
    one = _statuses(spark, data_root).limit(1).drop("id").crossJoin(spark.range(5000))
    _write_feed(spark, one.select(*schemas.STATUS.names), f"{workdir}/feed", 1)
    query = ss.start_dedup_job(ss.read_status_stream(spark, f"{workdir}/feed"), f"{workdir}/out", f"{workdir}/chk",
                               available_now=True)
    _run(query)
    assert spark.read.schema(schemas.STATUS).parquet(f"{workdir}/out").distinct().count() == 5000
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3 * PARTS


def _closed_stream(spark, statuses, folder):
    """The feed in one file, then a status made up to close every hour before it."""
    last = statuses.agg(F.max("received_at")).first()[0]
    closing = spark.createDataFrame([(-1, "-1", "closing", None, "Fri Jan 01 00:00:00 +0000 2100",
                                      ("Point", [0.0, 0.0]), None, None, (-1, None), last)], schemas.STATUS)
    _write_feed(spark, statuses, folder, 1)
    _write_feed(spark, closing, f"{folder}-closing", 1)
    os.rename(f"{folder}-closing/000.json", f"{folder}/999.json")
    os.utime(f"{folder}/999.json", (1_800_000_000, 1_800_000_000))
    return ss.read_status_stream(spark, folder, max_files_per_trigger=1)


def _same(got, want):
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_area_sentiment_equals_batch(spark, workdir, data_root):
    statuses = _statuses(spark, data_root)
    stream = _closed_stream(spark, statuses, f"{workdir}/feed")
    _run(ss.start_file_sink(ss.area_sentiment(stream), f"{workdir}/out", f"{workdir}/chk", available_now=True))
    got = spark.read.parquet(f"{workdir}/out").where(F.year("hour") < 2100)
    posts = st.enriched_geotagged_posts(st.first_deliveries(statuses)).where("ts is not null")
    want = posts.groupBy(F.date_trunc("hour", "ts").alias("hour"), F.expr("int(floor(lat * 10)) cell_y"),
                         F.expr("int(floor(lon * 10)) cell_x")).agg(F.count("*").alias("posts"), F.avg("sentiment").alias("s"))
    _same(got, want)


def test_hourly_volume_equals_batch(spark, workdir, data_root):
    statuses = _statuses(spark, data_root)
    stream = _closed_stream(spark, statuses, f"{workdir}/feed")
    _run(ss.start_file_sink(ss.hourly_volume(stream), f"{workdir}/out", f"{workdir}/chk", available_now=True))
    got = spark.read.parquet(f"{workdir}/out").where(F.year("window_start") < 2100)
    posts = st.posts_from_statuses(st.geotagged_statuses(st.first_deliveries(statuses)), keep=["user"])
    want = posts.where("ts is not null").groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*").alias("posts"), F.size(F.collect_set(F.coalesce("user.id", F.lit(-9)))).cast("long").alias("users"))
    _same(got, want)


def test_new_terms_equal_batch(spark, workdir, data_root):
    statuses = _statuses(spark, data_root)
    _write_feed(spark, statuses, f"{workdir}/feed", 2)
    stream = ss.read_status_stream(spark, f"{workdir}/feed", max_files_per_trigger=1)
    query = ss.start_new_terms_job(stream, f"{workdir}/out", f"{workdir}/chk", available_now=True)
    _run(query)
    assert query._jsq.explainInternal(False).count("regexp_extract_all") == 1
    posts = corpus.enrich(st.posts_from_statuses(statuses, keep=["received_at"]))
    want = posts.select(F.explode("tokens").alias("term"), "received_at").groupBy("term").agg(F.min("received_at"))
    _same(ss.read_new_terms(spark, f"{workdir}/out"), want)


def test_archive_mode_keeps_every_batch_once(spark, workdir, data_root):
    """The last batch is run again, as after a stop before its commit."""
    statuses = _statuses(spark, data_root)
    _write_feed(spark, statuses, f"{workdir}/feed", 3)

    def run():
        stream = ss.read_status_stream(spark, f"{workdir}/feed", max_files_per_trigger=1)
        _run(ss.start_report_job(stream, f"{workdir}/out", f"{workdir}/chk", mode="archive", output_format="json",
                                 preview=lambda rows: None, available_now=True))

    run()
    for name in ("2", ".2.crc"):
        os.remove(f"{workdir}/chk/commits/{name}")
    run()
    got = spark.read.schema("id bigint, report string").json(f"{workdir}/out").select("id", "report")
    _same(got, ss.report_records(statuses).select("id", "report"))
