"""Aggregate reports over statuses and stored posts.

All reports are keyed group-bys that Spark combines map-side before the
shuffle, so a hot author, term or day costs one partial row per partition.
Top-k reports rank with a window partitioned by the report key, never over
the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomood.functions.times import parse_feed_time, utc_date, utc_hour
from geomood.operators.statuses import is_geotagged

HASHTAG = r"#[\p{L}\p{N}_]+"
MENTION = r"@[\p{L}\p{N}_]+"


def _with_ts(statuses: DataFrame) -> DataFrame:
    return statuses.withColumn("ts", parse_feed_time("created_at"))


def hashtag_daily_counts(statuses: DataFrame) -> DataFrame:
    """Statuses per UTC day and lower-cased hashtag."""
    tags = (_with_ts(statuses).where(F.col("ts").isNotNull())
            .select("id", utc_date("ts").alias("day"),
                    F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), 0),
                                                 lambda h: F.lower(h))).alias("_tags")))
    return (tags.select("day", F.explode("_tags").alias("hashtag"))
            .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("statuses")))


def mention_counts(statuses: DataFrame) -> DataFrame:
    """Statuses and distinct authors per lower-cased mentioned handle."""
    mentions = statuses.select(
        F.col("user.id").alias("user_id"),
        F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")),
                                                          F.lit(MENTION), 0),
                                     lambda m: F.lower(m))).alias("_m"))
    return (mentions.select("user_id", F.explode("_m").alias("mention"))
            .groupBy("mention")
            .agg(F.count(F.lit(1)).alias("statuses"),
                 F.count_distinct("user_id").alias("authors")))


def user_daily_activity(statuses: DataFrame) -> DataFrame:
    """Statuses and geotagged statuses per author and UTC day."""
    return (_with_ts(statuses).where(F.col("ts").isNotNull())
            .groupBy(F.col("user.id").alias("user_id"), utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("statuses"),
                 F.count(F.when(is_geotagged(), 1)).alias("geotagged")))


def top_posters(statuses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most statuses and their most used screen name."""
    per_name = (statuses.groupBy(F.col("user.id").alias("user_id"),
                                 F.col("user.screen_name").alias("screen_name"))
                .agg(F.count(F.lit(1)).alias("_n")))
    per_user = per_name.groupBy("user_id").agg(
        F.sum("_n").alias("statuses"),
        F.min(F.when(F.col("screen_name").isNotNull(),
                     F.struct((-F.col("_n")).alias("neg"), F.col("screen_name")))).alias("_best"))
    ranked = per_user.select(
        "user_id", F.col("_best.screen_name").alias("screen_name"), "statuses")
    top = ranked.orderBy(F.col("statuses").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("statuses").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "user_id", "screen_name", F.col("statuses").cast("long").alias("statuses"))


def hourly_post_volume(statuses: DataFrame) -> DataFrame:
    """Statuses, geotagged statuses and English statuses per UTC hour."""
    return (_with_ts(statuses).where(F.col("ts").isNotNull())
            .groupBy(utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("statuses"),
                 F.count(F.when(is_geotagged(), 1)).alias("geotagged"),
                 F.count(F.when(F.col("lang") == "en", 1)).alias("english")))


def approx_daily_distinct_users(statuses: DataFrame) -> DataFrame:
    """Distinct authors per UTC day.

    Counted exactly with two keyed aggregates, (day, author) and then day;
    both combine map-side, so repeated deliveries and a hot author cost one
    partial row per partition.  A sketch (``approx_count_distinct``) would
    save the first shuffle but misses small days by more than 5%.
    """
    pairs = (_with_ts(statuses).where(F.col("ts").isNotNull())
             .select(utc_date("ts").alias("day"), F.col("user.id").alias("user_id"))
             .distinct())
    return pairs.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("users"))


def language_sentiment(posts: DataFrame) -> DataFrame:
    """Share of each sentiment class within each language."""
    counts = posts.groupBy("lang", "sentiment").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("lang")
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(w))


# ---- stored posts -------------------------------------------------------

def post_terms_table(stored: DataFrame) -> DataFrame:
    """``(fid, day, terms)`` with the JSON tokens parsed."""
    return stored.select("fid", "day", F.from_json("tokens", "array<string>").alias("terms"))


def term_counts(stored: DataFrame) -> DataFrame:
    """Occurrences and posts per term."""
    per_post = (post_terms_table(stored)
                .select("fid", F.explode("terms").alias("term"))
                .groupBy("fid", "term").agg(F.count(F.lit(1)).alias("_n")))
    return per_post.groupBy("term").agg(F.sum("_n").alias("occurrences"),
                                        F.count(F.lit(1)).alias("posts"))


def daily_top_terms(stored: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` terms per day by number of posts using them."""
    per_day = (post_terms_table(stored)
               .select("day", F.explode(F.array_distinct("terms")).alias("term"))
               .groupBy("day", "term").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("term").asc())
    return (per_day.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("day", "rank", "term", "posts"))


def post_tfidf(stored: DataFrame) -> DataFrame:
    """tf * ln(N / df) per post and distinct term."""
    terms = post_terms_table(stored).select("fid", "terms", F.size("terms").alias("_len"))
    n_posts = stored.select(F.count(F.lit(1))).scalar()
    tf = (terms.where(F.col("_len") > 0)
          .select("fid", "_len", F.explode("terms").alias("term"))
          .groupBy("fid", "term", "_len").agg(F.count(F.lit(1)).alias("_n"))
          .withColumn("tf", F.col("_n") / F.col("_len")))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    return (tf.join(df, "term")
            .withColumn("idf", F.log(n_posts / F.col("_df")))
            .select("fid", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")))


def term_cooccurrence(stored: DataFrame, min_posts: int = 5) -> DataFrame:
    """Pairs of distinct terms held by at least ``min_posts`` posts.

    A pair can only reach ``min_posts`` when both of its terms do, so the
    terms below that support are removed from every post before pairs are
    formed (exact pruning); pairs are then counted with a keyed aggregate.
    """
    distinct_terms = post_terms_table(stored).select(
        "fid", F.array_distinct(F.filter("terms", lambda t: t.isNotNull())).alias("terms"))
    exploded = distinct_terms.select("fid", F.explode("terms").alias("term"))
    frequent = (exploded.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
                .where(F.col("_df") >= min_posts).select("term"))
    kept = (exploded.join(frequent, "term", "left_semi")
            .groupBy("fid").agg(F.array_sort(F.collect_set("term")).alias("terms")))
    pairs = kept.select(F.explode(F.flatten(F.transform(
        "terms", lambda a, i: F.transform(F.slice("terms", i + 2, F.size("terms")),
                                          lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))))))
        .alias("p"))
    return (pairs.groupBy(F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b"))
            .agg(F.count(F.lit(1)).alias("posts"))
            .where(F.col("posts") >= min_posts))


def daily_sentiment_distribution(stored: DataFrame) -> DataFrame:
    """Posts per day and stored sentiment value, with the share of the day."""
    counts = (stored.groupBy("day", F.col("sentiment").try_cast("double").alias("sentiment"))
              .agg(F.count(F.lit(1)).alias("posts")))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("day")))


def area_daily_sentiment(stored: DataFrame) -> DataFrame:
    """Posts and mean sentiment per tenth-of-a-degree cell and day."""
    return (stored.groupBy("day",
                           F.floor(F.col("lat") * 10).cast("int").alias("cell_y"),
                           F.floor(F.col("lon") * 10).cast("int").alias("cell_x"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg(F.col("sentiment").try_cast("double")).alias("mean_sentiment")))


def approx_term_heavy_hitters(stored: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Terms used by at least ``min_share`` of posts, with their post counts.

    Stored posts hold one row per feature id, so a term's post count is the
    number of posts whose distinct terms include it: one counter per term,
    combined map-side, exact.
    """
    n_posts = stored.select(F.count(F.lit(1))).scalar()
    counts = (post_terms_table(stored).select(F.explode(F.array_distinct("terms")).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("posts")))
    return counts.where(F.col("posts") >= n_posts * min_share).select("term", "posts")


def rainfall_band(rainfall) -> F.Column:
    return (F.when(rainfall == 0, "dry").when((rainfall > 0) & (rainfall <= 5), "light")
            .when(rainfall > 5, "wet"))

