"""Queries over the raw status feed.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected to Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomood.operators import analytics, corpus, statuses as st, views
from geomood.operators import features as ft
from geomood.sources.tables import read_table


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


def status_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged statuses enriched into posts with terms and a sentiment class."""
    return st.enriched_geotagged_posts(_statuses(spark, data_dir))


def geotagged_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses carrying a point location, any language or country."""
    return st.geotagged_statuses(_statuses(spark, data_dir))


def english_geotagged_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """English statuses with a geo field."""
    return st.english_geotagged_statuses(_statuses(spark, data_dir))


def posts_from_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status flattened to a post, unenriched."""
    return st.posts_from_statuses(_statuses(spark, data_dir))


def status_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of each status id."""
    return st.first_deliveries(_statuses(spark, data_dir))


def status_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that cannot become a complete post, with the first reason."""
    return st.status_rejects(_statuses(spark, data_dir))


def late_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that arrived more than an hour after creation."""
    return st.late_statuses(_statuses(spark, data_dir))


def view_rows_from_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-keyed view rows of English statuses with a geo field."""
    return views.view_rows_from_statuses(_statuses(spark, data_dir))


def view_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view rows numbered in ascending time order."""
    return views.view_by_timestamp(_statuses(spark, data_dir))


def posts_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged statuses as unenriched point-feature rows."""
    return posts_to_features_of(_statuses(spark, data_dir))


def posts_to_features_of(statuses: DataFrame) -> DataFrame:
    """Geotagged statuses in the point-feature layout (tokens '[]', sentiment '0.0')."""
    return ft.posts_to_features(st.posts_from_statuses(st.geotagged_statuses(statuses)))


def _first(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """First deliveries, reading only the columns a report needs.

    Repeated deliveries differ only in ``received_at``, so de-duplicating a
    projection keeps the same rows and lets the scan prune the rest.
    """
    return st.first_deliveries(_statuses(spark, data_dir).select("id", "received_at", *cols))


def hashtag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses per UTC day and lower-cased hashtag (first deliveries only)."""
    return analytics.hashtag_daily_counts(_first(spark, data_dir, "created_at", "text"))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses and distinct authors per lower-cased mentioned handle."""
    return analytics.mention_counts(_first(spark, data_dir, "text", "user"))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's statuses and geotagged statuses per UTC day."""
    return analytics.user_daily_activity(_first(spark, data_dir, "created_at", "user", "geo"))


def top_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty authors with the most statuses, with their most used screen name."""
    return analytics.top_posters(_first(spark, data_dir, "user"))


def hourly_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses, geotagged statuses and English statuses per UTC hour."""
    return analytics.hourly_post_volume(_first(spark, data_dir, "created_at", "geo", "lang"))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors per UTC day, estimated; repeats cannot change it."""
    return analytics.approx_daily_distinct_users(_statuses(spark, data_dir))


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment class shares per language over enriched geotagged statuses."""
    located = st.geotagged_statuses(_statuses(spark, data_dir).select("id", "received_at", "created_at", "text", "lang", "geo"))
    posts = st.enriched_geotagged_posts(st.first_deliveries(located), keep=["lang"])
    return analytics.language_sentiment(posts).select("lang", "sentiment", "posts", "share")


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per term of each enriched geotagged status."""
    return corpus.term_occurrences(status_batch_job(spark, data_dir))


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.corpus(_statuses(spark, data_dir))


def corpus_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct post text split into numbered sentences."""
    return corpus.corpus_sentences(_corpus(spark, data_dir))


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence split into numbered tokens; URLs, mentions and hashtags stay whole."""
    return corpus.corpus_tokens(_corpus(spark, data_dir))


def corpus_pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus token with its Penn Treebank tag."""
    return corpus.corpus_pos_tags(_corpus(spark, data_dir))


def content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus tokens whose tag marks a content word."""
    return corpus.content_words(_corpus(spark, data_dir))


def corpus_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content words with their lower-case dictionary form."""
    return corpus.corpus_lemmas(_corpus(spark, data_dir))


def post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's distinct content-word lemmas in code-point order."""
    return corpus.post_terms(_corpus(spark, data_dir))


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus sentence with its sentiment class 0..4."""
    return corpus.sentence_sentiment(_corpus(spark, data_dir))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's number of sentences and the class of its longest sentence."""
    return corpus.post_sentiment(_corpus(spark, data_dir))


def status_reports(statuses: DataFrame) -> DataFrame:
    """Geotagged statuses rendered as the seven-line report record."""
    posts = st.enriched_geotagged_posts(statuses)
    return ft.posts_report(posts).select(F.col("id").cast("long").alias("id"), "report")


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------

_GEO_SQL = ("(coalesce(len(geo.coordinates) >= 2, false) "
            "AND geo.coordinates[1] IS NOT NULL AND geo.coordinates[2] IS NOT NULL)")
_TS_SQL = ("CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
           "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \\d{2} \\d{2}:\\d{2}:\\d{2} "
           "\\+0000 \\d{4}') THEN try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') END")
_FIRST_SQL = ("(SELECT * FROM statuses QUALIFY row_number() OVER "
              "(PARTITION BY id ORDER BY received_at) = 1)")

GEOTAGGED_STATUSES_SQL = f"SELECT * FROM statuses WHERE {_GEO_SQL}"

ENGLISH_GEOTAGGED_STATUSES_SQL = "SELECT * FROM statuses WHERE lang = 'en' AND geo IS NOT NULL"

POSTS_FROM_STATUSES_SQL = f"""
SELECT CAST(id AS VARCHAR) AS id, {_TS_SQL} AS ts,
       CASE WHEN {_GEO_SQL} THEN geo.coordinates[1] END AS lat,
       CASE WHEN {_GEO_SQL} THEN geo.coordinates[2] END AS lon,
       text, CAST([] AS VARCHAR[]) AS tokens, 0.0::DOUBLE AS sentiment
FROM statuses"""

STATUS_DEDUP_SQL = f"SELECT * FROM {_FIRST_SQL}"

STATUS_REJECTS_SQL = f"""
SELECT id, received_at, reason FROM (
  SELECT id, received_at,
         CASE WHEN NOT {_GEO_SQL} THEN 'no_location'
              WHEN ({_TS_SQL}) IS NULL THEN 'bad_time'
              WHEN text IS NULL THEN 'no_text' END AS reason
  FROM statuses) WHERE reason IS NOT NULL"""

LATE_STATUS_REPORT_SQL = f"""
SELECT id, ts, received_at, CAST(floor(epoch_us(received_at) / 1e6 - epoch_us(ts) / 1e6) AS BIGINT)
       AS delay_seconds
FROM (SELECT id, ({_TS_SQL}) AT TIME ZONE 'UTC' AS ts, received_at FROM statuses)
WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 3600000000"""

HASHTAG_DAILY_COUNTS_SQL = f"""
SELECT day, hashtag, count(*) AS statuses FROM (
  SELECT DISTINCT id, CAST({_TS_SQL} AS DATE) AS day, unnest(list_distinct(
         list_transform(regexp_extract_all(text, '#[\\p{{L}}\\p{{N}}_]+'), lambda h: lower(h)))) AS hashtag
  FROM {_FIRST_SQL} WHERE ({_TS_SQL}) IS NOT NULL)
GROUP BY day, hashtag"""

MENTION_COUNTS_SQL = f"""
SELECT mention, count(*) AS statuses, count(DISTINCT user_id) AS authors FROM (
  SELECT DISTINCT id, "user".id AS user_id, unnest(list_distinct(
         list_transform(regexp_extract_all(coalesce(text, ''), '@[\\p{{L}}\\p{{N}}_]+'),
                        lambda m: lower(m)))) AS mention
  FROM {_FIRST_SQL})
GROUP BY mention"""

USER_DAILY_ACTIVITY_SQL = f"""
SELECT "user".id AS user_id, CAST({_TS_SQL} AS DATE) AS day, count(*) AS statuses,
       count(*) FILTER (WHERE {_GEO_SQL}) AS geotagged
FROM {_FIRST_SQL} WHERE ({_TS_SQL}) IS NOT NULL
GROUP BY 1, 2"""

TOP_POSTERS_SQL = f"""
WITH f AS {_FIRST_SQL},
per_user AS (SELECT "user".id AS user_id, count(*) AS statuses FROM f GROUP BY 1),
names AS (SELECT "user".id AS user_id, "user".screen_name AS screen_name, count(*) AS n
          FROM f WHERE "user".screen_name IS NOT NULL GROUP BY 1, 2),
best AS (SELECT user_id, screen_name FROM names
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, screen_name) = 1)
SELECT CAST(row_number() OVER (ORDER BY statuses DESC, p.user_id) AS INTEGER) AS rank,
       p.user_id, b.screen_name, p.statuses
FROM per_user p LEFT JOIN best b USING (user_id)
ORDER BY statuses DESC, p.user_id LIMIT 20"""

HOURLY_POST_VOLUME_SQL = f"""
SELECT date_trunc('hour', {_TS_SQL}) AS hour, count(*) AS statuses,
       count(*) FILTER (WHERE {_GEO_SQL}) AS geotagged,
       count(*) FILTER (WHERE lang = 'en') AS english
FROM {_FIRST_SQL} WHERE ({_TS_SQL}) IS NOT NULL
GROUP BY 1"""

_SENTENCES_SQL = r"""
SELECT id, CAST(i AS INTEGER) AS sentence_no, l[i] AS sentence FROM (
  SELECT id, list_filter(list_transform(
           string_split(regexp_replace(text, '([.!?])[ \t\n\r\f]+', '\1' || chr(1), 'g'), chr(1)),
           lambda x: regexp_replace(x, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g')),
         lambda x: x <> '') AS l
  FROM (SELECT DISTINCT id, text FROM statuses WHERE text IS NOT NULL)) s,
  range(1, len(l) + 1) t(i)"""

CORPUS_SENTENCES_SQL = _SENTENCES_SQL

CORPUS_TOKENS_SQL = rf"""
SELECT id, sentence_no, CAST(j AS INTEGER) AS token_no, toks[j] AS token FROM (
  SELECT id, sentence_no, regexp_extract_all(
           replace(replace(replace(replace(sentence, '&amp;', '&'), '&lt;', '<'), '&gt;', '>'),
                   '&quot;', '"'),
           'https?://[^\s]+|[@#][\p{{L}}\p{{N}}_]+|[\p{{L}}\p{{N}}]+(?:[''’-][\p{{L}}\p{{N}}]+)*') AS toks
  FROM ({_SENTENCES_SQL})) s, range(1, len(toks) + 1) t(j)"""
