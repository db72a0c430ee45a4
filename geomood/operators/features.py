"""Post layouts: point features, JSON export and the report record.

The point-feature layout stores everything as text except ``lat``, ``lon``
and the ``day`` partition column: ``location`` is WKT ``POINT (lon lat)``,
``timestamp`` ISO-8601 with milliseconds, ``tokens`` a JSON array and
``sentiment`` the class as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomood import schemas
from geomood.functions import geo
from geomood.functions.times import iso_millis, utc_date


def posts_to_features(posts: DataFrame) -> DataFrame:
    """Typed posts -> point-feature rows (the id becomes the feature id)."""
    return posts.select(
        F.col("id").alias("fid"),
        geo.wkt_point("lon", "lat").alias("location"),
        iso_millis("ts").alias("timestamp"),
        F.col("text"),
        F.to_json(F.coalesce(F.col("tokens"), F.array().cast("array<string>"))).alias("tokens"),
        F.col("sentiment").cast("string").alias("sentiment"),
        F.col("lat"), F.col("lon"),
        utc_date("ts").alias("day"),
    )


def posts_from_features(features: DataFrame) -> DataFrame:
    """Point-feature rows -> typed posts; values that do not parse become null."""
    return features.select(
        F.col("fid").alias("id"),
        F.col("timestamp").try_cast("timestamp").alias("ts"),
        geo.wkt_y("location").alias("lat"),
        geo.wkt_x("location").alias("lon"),
        F.col("text"),
        F.from_json(F.col("tokens"), "array<string>").alias("tokens"),
        F.col("sentiment").try_cast("double").alias("sentiment"),
    )


def posts_to_json(posts: DataFrame) -> DataFrame:
    """``(id, json)``: the time-keyed JSON row that the dump reader accepts.

    Unknown tokens and a sentiment that is unknown or not finite are written
    as the reader's defaults, an empty array and 0.0.
    """
    finite = F.abs("sentiment") < float("inf")
    doc = F.struct(
        F.col("id").alias("id"),
        F.array(iso_millis("ts")).alias("key"),
        F.struct(F.array(F.col("lat"), F.col("lon")).alias("location"),
                 F.col("text").alias("text"),
                 F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"),
                 F.when(finite, F.col("sentiment")).otherwise(0.0).alias("sentiment")).alias("value"))
    return posts.select("id", F.to_json(doc).alias("json"))


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def report_record(id_col, lat, lon, ts, text, tokens, sentiment) -> F.Column:
    """The labelled seven-line record; doubles print as the JVM prints them."""
    token_list = F.coalesce(F.concat(F.lit("["), F.array_join(tokens, ", ", "null"), F.lit("]")),
                            F.lit("null"))
    return F.concat_ws(
        "\n",
        F.concat(F.lit("ID:"), _text(id_col)),
        F.concat(F.lit(" Lat:"), _text(lat)),
        F.concat(F.lit(" Longi:"), _text(lon)),
        F.concat(F.lit(" date:"), _text(iso_millis(ts))),
        F.concat(F.lit(" text:"), _text(text)),
        F.concat(F.lit(" tokens:"), token_list),
        F.concat(F.lit(" sentiment:"), _text(sentiment)),
    )


def posts_report(posts: DataFrame) -> DataFrame:
    """``(id, report)`` for typed posts."""
    return posts.select("id", report_record(F.col("id"), F.col("lat"), F.col("lon"), F.col("ts"),
                                            F.col("text"), F.col("tokens"),
                                            F.col("sentiment")).alias("report"))


def feature_instant():
    return F.col("timestamp").try_cast("timestamp")


def one_row_per_fid(features: DataFrame) -> DataFrame:
    """Compact a feature table to one row per ``fid`` with a deterministic survivor.

    The survivor has the smallest timestamp instant, then the smallest text,
    tokens and sentiment by code point; the remaining columns only break
    ties between identical copies.  The minimum is combined map-side, so a
    fid repeated across many partitions costs one row per partition.
    """
    cols = schemas.POST_FEATURE_COLUMNS
    rest = [c for c in cols if c not in ("fid", "timestamp", "text", "tokens", "sentiment")]
    key = F.struct(feature_instant().isNull().alias("_untimed"), feature_instant().alias("_instant"), "text", "tokens", "sentiment",
                   "timestamp", *rest)
    return (features.groupBy("fid").agg(F.min(key).alias("_best"))
            .select("fid", *[F.col(f"_best.{c}").alias(c) for c in cols if c != "fid"])
            .select(*cols))


def one_row_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each combination of ``keys``: posts by ``one_row_per_fid``, others the smallest row."""
    if rows.columns == schemas.POST_FEATURE_COLUMNS and keys == ["fid"]:
        return one_row_per_fid(rows)
    rest = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_best"))
            .select(*[c if c in keys else F.col(f"_best.{c}").alias(c) for c in rows.columns]))


def merge_rows(stored: DataFrame, new: DataFrame, keys: list[str],
               day: str = "day", unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rows and days to rewrite so that each key has exactly one row, new rows winning.

    ``new`` holds one row per key.  A day must be rewritten when it holds a
    stored row whose key is new, or whose key has several stored rows (those
    are compacted to one survivor), or when a new row lands in it.  ``unique``
    says that no stored key is repeated, which saves grouping all of them.  Returns
    ``(rows_for_those_days, those_days)``; all other days stay as they are.
    """
    changing = new.select(*keys)
    if not unique:
        changing = changing.unionByName(stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                                        .where(F.col("_n") > 1).select(*keys))
    days = (stored.join(changing, keys, "left_semi").select(day)
            .unionByName(new.select(day)).distinct())
    in_days = stored.join(days, stored[day].eqNullSafe(days[day]), "left_semi")
    kept = one_row_per_key(in_days.join(new.select(*keys), keys, "left_anti").select(*stored.columns), keys)
    return kept.unionByName(new.select(*kept.columns)), days
