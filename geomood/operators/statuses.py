"""Raw status filters, de-duplication and flattening to posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomood.functions import geo
from geomood.functions.times import parse_feed_time

GEO = "geo.coordinates"


def is_geotagged() -> Column:
    """Status carries a point: ``geo.coordinates`` has two non-null leading values."""
    return geo.geotagged(F.col(GEO))


def geotagged_statuses(statuses: DataFrame, lang: str | None = None,
                       country: str | None = None) -> DataFrame:
    """Statuses with a point location; language and country tests are optional."""
    cond = is_geotagged()
    if lang is not None:
        cond = cond & (F.col("lang") == lang)
    if country is not None:
        cond = cond & (F.col("place.country_code") == country)
    return statuses.where(cond)


def english_geotagged_statuses(statuses: DataFrame) -> DataFrame:
    """Statuses in English with a geo field, as the time-keyed view selects them."""
    return statuses.where((F.col("lang") == "en") & F.col("geo").isNotNull())


def first_deliveries(statuses: DataFrame) -> DataFrame:
    """One row per status id: the delivery with the smallest ``received_at``.

    Deliveries that tie on ``received_at`` are identical copies, so taking
    the minimum of the whole row is deterministic.  The aggregate combines
    map-side before the shuffle, so a hot id costs one row per partition.
    """
    rest = [c for c in statuses.columns if c not in ("id", "received_at")]
    best = F.min(F.struct("received_at", *rest)).alias("best")
    return (statuses.groupBy("id").agg(best)
            .select("id", *[F.col(f"best.{c}").alias(c) for c in rest], "best.received_at")
            .select(*statuses.columns))


def posts_from_statuses(statuses: DataFrame, id_as_text: bool = True,
                        keep: list[str] | None = None) -> DataFrame:
    """Flatten statuses to posts: id (as text by default), creation time, point, text.

    Tokens start empty and sentiment at 0.0; the point is null for a status
    without one.  ``keep`` names status columns to carry along.
    """
    tagged = is_geotagged()
    return statuses.select(
        *(keep or []),
        (F.col("id").cast("string") if id_as_text else F.col("id")).alias("id"),
        parse_feed_time("created_at").alias("ts"),
        F.when(tagged, geo.first(GEO)).alias("lat"),
        F.when(tagged, geo.second(GEO)).alias("lon"),
        F.col("text"),
        F.array().cast("array<string>").alias("tokens"),
        F.lit(0.0).alias("sentiment"),
    )


def status_rejects(statuses: DataFrame) -> DataFrame:
    """Deliveries that cannot become a complete post, with the first reason."""
    reason = (F.when(~is_geotagged(), "no_location")
              .when(parse_feed_time("created_at").isNull(), "bad_time")
              .when(F.col("text").isNull(), "no_text"))
    return (statuses.select("id", "received_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def late_statuses(statuses: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Deliveries that arrived more than ``min_delay_seconds`` after creation."""
    ts = parse_feed_time("created_at")
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    return (statuses.select("id", ts.alias("ts"), "received_at")
            .where(F.col("ts").isNotNull())
            .withColumn("delay_us", delay_us)
            .where(F.col("delay_us") > min_delay_seconds * 1_000_000)
            .select("id", "ts", "received_at",
                    F.floor(F.col("delay_us") / 1_000_000).cast("long").alias("delay_seconds")))


def enriched_geotagged_posts(statuses: DataFrame, keep: list[str] | None = None,
                             partitions: int | None = None) -> DataFrame:
    """Geotagged statuses as posts with terms and sentiment; the id stays numeric."""
    from geomood.operators.corpus import enrich
    return enrich(posts_from_statuses(geotagged_statuses(statuses), id_as_text=False, keep=keep),
                  partitions=partitions)
