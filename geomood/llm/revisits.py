"""Web captures answered with "not modified", resolved to the capture they refer to.

A crawler that asks for a known page may get status 304 and stores a revisit
record without a body.  Each one is joined, as of its time, to the latest
earlier full response of the same canonical URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that describe one message or its body; a 304 response never updates them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding",
                 "upgrade"]


def canonical_url(url: Column) -> Column:
    """URL with scheme and host in lower case, without default port, fragment or user; null stays null."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    head = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(plain, F.length(head) + 1, F.length(plain))
    head = F.regexp_replace(F.regexp_replace(head, r"//[^@]*@", "//"), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    return F.concat(head, F.when(rest == "", "/").when(rest.startswith("?"), F.concat(F.lit("/"), rest)).otherwise(rest))


def lower_names(headers: Column) -> Column:
    """Header map with lower-case names; of names that differ only in case the last one counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda name: F.struct(name, F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"])))


def same_validators(stored: Column, answer: Column) -> Column:
    """Whether the 304's ETag, or else its date, is that of the stored response; true where it names neither."""
    tag = F.regexp_replace(answer["etag"], "^W/", "")
    return (F.when(answer["etag"].isNotNull() & stored["etag"].isNotNull(),
                   tag == F.regexp_replace(stored["etag"], "^W/", ""))
            .when(answer["last-modified"].isNotNull() & stored["last-modified"].isNotNull(),
                  answer["last-modified"] == stored["last-modified"])
            .otherwise(answer["etag"].isNull() & answer["last-modified"].isNull()))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit: record_id, url, captured_at, state, source_id, status, headers, body.

    ``records`` has record_id (unique), url, captured_at, status, headers
    (map) and body.  Status 304 marks a revisit, 200 a full response.
    ``state`` is "resolved", "changed" when the validators of the latest
    earlier response differ, or "unknown" when there is none; only resolved
    rows have a source, its status and body, and its headers updated by
    those that a 304 may change.  At equal times a response counts as
    earlier, and the largest record_id is the latest.  A revisit with a null
    url or time is unknown.  Other columns are ignored.

    A URL may hold a large share of all captures.  They are cut into hours:
    each hour's last response is found by a map-side aggregate, carried
    forward over the hours, and only then looked up within one hour.
    """
    known = records.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", "status", canonical_url(F.col("url")).alias("page"),
        F.date_trunc("hour", "captured_at").alias("hour"), lower_names(F.col("headers")).alias("headers"))
    placed = known.where("page is not null and captured_at is not null")
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", F.map_entries("headers").alias("headers")))
    hours = placed.groupBy("page", "hour").agg(F.max(full).alias("last"))
    earlier = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("page", "hour", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    within = Window.partitionBy("page", "hour").orderBy("captured_at", "status", "record_id")
    found = (placed.withColumn("own", F.last(full, ignorenulls=True).over(within)).where("status = 304")
             .join(carried, ["page", "hour"]).withColumn("source", F.coalesce("own", "carried")))
    stored = F.map_from_entries("source.headers")
    state = (F.when(F.col("source").isNull(), "unknown").when(same_validators(stored, F.col("headers")), "resolved")
             .otherwise("changed"))
    update = F.map_filter("headers", lambda name, _: ~name.isin(FIXED_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name))
    found = found.select("record_id", "url", "captured_at", state.alias("state"), F.col("source.record_id").alias("source_id"),
                         F.map_concat(kept, update).alias("headers"))
    resolved = F.col("state") == "resolved"
    found = found.select("record_id", "url", "captured_at", "state", F.when(resolved, F.col("source_id")).alias("source_id"),
                         F.when(resolved, F.col("headers")).alias("headers"))
    lost = known.where("status = 304 and (page is null or captured_at is null)").select(
        "record_id", "url", "captured_at", F.lit("unknown").alias("state"), F.lit(None).alias("source_id"),
        F.lit(None).alias("headers"))
    bodies = records.where("status = 200").select(F.col("record_id").alias("source_id"), "status", "body")
    return found.unionByName(lost).join(bodies, "source_id", "left").select(
        "record_id", "url", "captured_at", "state", "source_id", "status", "headers", "body")
