"""Structured Streaming over arriving status files.

The transformations are the batch ones (``geomood.operators``) applied to a
streaming DataFrame; only the sinks and the stateful steps are specific to
streaming.  Every query keeps its progress in a checkpoint folder, so a
restart after a stop resumes without losing or repeating input:

* ``start_report_job``        seven-line report records, a preview of ten
                              per batch, and either the latest batch's files
                              (``mode="latest"``) or one folder per batch id
                              (``mode="archive"``)
* ``start_post_table_job``    enriched geotagged posts appended to the post
                              feature table, one row per post id
* ``start_dedup_job``         the earliest delivery of each id within a delay
* ``hourly_volume``           posts and distinct authors per event-time hour
* ``start_new_terms_job``     each term with the arrival time it first appeared
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geomood import schemas
from geomood.functions.times import parse_feed_time
from geomood.operators import corpus, features as ft, statuses as st
from geomood.sources.feature_table import FeatureTable
from geomood.sources.sinks import write_text_overwrite
from geomood.streaming.earliest import ROCKSDB, STATE_STORE, earliest_deliveries

DEFAULT_TRIGGER = "10 seconds"


def read_status_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Status JSON files arriving in ``path``, read with the fixed status schema."""
    reader = (spark.readStream.schema(schemas.STATUS)
              .option("timestampFormat", schemas.JSON_TIMESTAMP_READ))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def enrich_stream(statuses: DataFrame) -> DataFrame:
    """Every status flattened and enriched into a post, without state."""
    return corpus.enrich(st.posts_from_statuses(statuses))


def report_records(statuses: DataFrame) -> DataFrame:
    """``(id, report, received_at)`` for geotagged statuses, enriched."""
    posts = st.enriched_geotagged_posts(statuses, keep=["received_at"])
    rec = ft.report_record(F.col("id"), F.col("lat"), F.col("lon"), F.col("ts"), F.col("text"),
                           F.col("tokens"), F.col("sentiment"))
    return posts.select("id", rec.alias("report"), "received_at")


def _start(writer, checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def start_report_job(statuses: DataFrame, output_path: str, checkpoint: str,
                     mode: str = "latest", preview: Callable[[list], None] | None = None,
                     preview_rows: int = 10, trigger: str | None = DEFAULT_TRIGGER,
                     available_now: bool = False, output_format: str = "text") -> StreamingQuery:
    """Render geotagged statuses as report records batch by batch.

    ``mode="latest"`` overwrites ``output_path`` every batch, so only the
    latest batch remains (an empty batch empties it).  ``mode="archive"``
    writes each batch to ``output_path/batch=<id>``; a batch run again after
    a restart overwrites only its own folder.  The first ``preview_rows``
    records of each batch (by arrival, then id) go to ``preview``.  With
    ``output_format="json"`` each record is written as ``{id, report}`` so
    records holding line breaks can be read back one by one.
    """
    if mode not in ("latest", "archive"):
        raise ValueError(f"unknown mode {mode}")
    show = preview or (lambda rows: print("\n".join(r["report"] for r in rows)))
    records = report_records(statuses)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            show(batch.orderBy("received_at", "id").limit(preview_rows).collect())
            target = output_path if mode == "latest" else f"{output_path}/batch={batch_id}"
            if output_format == "json":
                batch.select("id", "report").write.mode("overwrite").json(target)
            else:
                write_text_overwrite(batch.select("report"), target)
        finally:
            batch.unpersist()

    return _start(records.writeStream.foreachBatch(each_batch), checkpoint, trigger, available_now)


def start_post_table_job(statuses: DataFrame, table: FeatureTable, checkpoint: str,
                         trigger: str | None = DEFAULT_TRIGGER,
                         available_now: bool = False) -> StreamingQuery:
    """Append enriched geotagged posts to the feature table, one row per post id.

    Within a batch the first delivery with a location is kept for each id; ids already stored
    are skipped.  Repeats share the creation time and so the day, which
    limits the lookup to the batch's day folders.  A batch run again after a
    restart finds its own rows stored and adds nothing, so the write is
    idempotent.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        first = st.first_deliveries(st.geotagged_statuses(batch))
        posts = ft.posts_to_features(corpus.enrich(st.posts_from_statuses(first)))
        posts = posts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r["day"] for r in posts.select("day").distinct().collect()]
            stored, new = table.lookup(), posts
            if stored is not None and days:
                known = [d for d in days if d is not None]
                cond = F.col("day").isin(known) if known else F.lit(False)
                if None in days:
                    cond = cond | F.col("day").isNull()
                new = posts.join(stored.where(cond).select("fid"), "fid", "left_anti")
            table.append(new)
        finally:
            posts.unpersist()

    return _start(statuses.writeStream.foreachBatch(each_batch), checkpoint, trigger, available_now)


def start_dedup_job(statuses: DataFrame, output_path: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(hours=1),
                    trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Append the earliest delivery of every id to Parquet files, dropping those up to ``delay`` after it."""
    session = statuses.sparkSession
    before = session.conf.get(STATE_STORE)
    session.conf.set(STATE_STORE, ROCKSDB)
    try:
        return start_file_sink(earliest_deliveries(statuses, delay), output_path, checkpoint, trigger, available_now)
    finally:
        session.conf.set(STATE_STORE, before)


def hourly_volume(statuses: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Geotagged posts and distinct authors per event-time hour.

    Rows more than ``delay`` behind the largest event time seen may be
    dropped.  Repeat deliveries of an id are removed first; authors are
    counted exactly by a first aggregate per (hour, author) feeding a
    second per hour.  Each window is emitted once the watermark closes it.
    """
    posts = (statuses.where(st.is_geotagged())
             .select("id", F.col("user.id").alias("user_id"),
                     parse_feed_time("created_at").alias("ts"))
             .where(F.col("ts").isNotNull())
             .withWatermark("ts", delay)
             .dropDuplicates(["id", "ts"]))
    per_author = (posts.groupBy(F.window("ts", "1 hour").alias("w"), "user_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    per_hour = (per_author.groupBy(F.window(F.window_time("w"), "1 hour").alias("w"))
                .agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("users")))
    return per_hour.select(F.col("w.start").alias("window_start"), "posts", "users")


def area_sentiment(statuses: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Posts and mean sentiment per event-time hour and tenth-of-a-degree cell.

    Of repeat deliveries (equal id and creation time) the first received
    counts.  Only posts that remain are annotated.  An hour is emitted once,
    when the watermark, ``delay`` behind the largest event time seen, closes it.
    """
    posts = (st.posts_from_statuses(st.geotagged_statuses(statuses), keep=["received_at"])
             .where(F.col("ts").isNotNull())
             .withWatermark("ts", delay))
    first = (posts.groupBy(F.window("ts", "1 hour").alias("w"), "id", F.unix_micros("ts").alias("at"))
             .agg(F.min(F.struct("received_at", "lat", "lon", "text")).alias("first"))
             .select("w", "first.lat", "first.lon", "first.text",
                     F.array().cast("array<string>").alias("tokens"), F.lit(0.0).alias("sentiment")))
    cells = (corpus.enrich(first)
             .groupBy(F.window(F.window_time("w"), "1 hour").alias("w"),
                      F.floor(F.col("lat") * 10).cast("int").alias("cell_y"),
                      F.floor(F.col("lon") * 10).cast("int").alias("cell_x"))
             .agg(F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("mean_sentiment")))
    return cells.select(F.col("w.start").alias("hour"), "cell_y", "cell_x", "posts", "mean_sentiment")


def start_new_terms_job(statuses: DataFrame, output_path: str, checkpoint: str,
                        trigger: str | None = DEFAULT_TRIGGER,
                        available_now: bool = False) -> StreamingQuery:
    """Keep each term's first arrival time as streaming state.

    The state store holds one row per term; each batch writes the terms
    whose first arrival changed to ``output_path/batch=<id>`` (a re-run batch
    overwrites its own folder).  ``read_new_terms`` combines them.
    """
    posts = corpus.enrich(st.posts_from_statuses(statuses, keep=["received_at"]))
    terms = (corpus.term_occurrences(posts, "received_at")
             .groupBy("term").agg(F.min("received_at").alias("first_seen")))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    writer = terms.writeStream.outputMode("update").foreachBatch(each_batch)
    return _start(writer, checkpoint, trigger, available_now)


def read_new_terms(spark: SparkSession, output_path: str) -> DataFrame:
    """``(term, first_seen)`` from the folders written by ``start_new_terms_job``."""
    return (spark.read.schema("term string, first_seen timestamp").parquet(output_path)
            .groupBy("term").agg(F.min("first_seen").alias("first_seen")))


def start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                    available_now: bool = False) -> StreamingQuery:
    """Append a streaming DataFrame to Parquet files (exactly once through the sink log)."""
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    return _start(writer, checkpoint, trigger, available_now)
