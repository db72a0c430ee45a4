"""Queries over the stored post feature table.

"Stored posts" are the table compacted to one row per feature id (see
``geomood.operators.features.one_row_per_fid``); repeated loads of the same
post therefore count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomood.operators import analytics, corpus, features as ft
from geomood.operators.nearest import nearest_station_weather
from geomood.operators.weather import measure, stations_clean
from geomood.functions.times import parse_day
from geomood.sources.tables import read_table
from geomood.operators.clusters import location_clusters


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_features")


def stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post feature table compacted to one row per feature id."""
    return ft.one_row_per_fid(_features(spark, data_dir))


def post_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post feature table compacted to one row per feature id."""
    return stored_posts(spark, data_dir)


def posts_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature rows as typed posts."""
    return ft.posts_from_features(_features(spark, data_dir))


def posts_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts as time-keyed JSON lines that the dump reader accepts."""
    return ft.posts_to_json(ft.posts_from_features(_features(spark, data_dir)))


def posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts rendered as the seven-line report record."""
    return ft.posts_report(ft.posts_from_features(_features(spark, data_dir)))


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows as posts with terms appended and sentiment re-scored."""
    return corpus.enrich(ft.posts_from_features(_features(spark, data_dir)))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and posts per stored term."""
    return analytics.term_counts(stored_posts(spark, data_dir))


def daily_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms used by the most stored posts on each day."""
    return analytics.daily_top_terms(stored_posts(spark, data_dir))


def post_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf-idf of every term of every stored post."""
    return analytics.post_tfidf(stored_posts(spark, data_dir))


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct terms held together by at least five stored posts."""
    return analytics.term_cooccurrence(stored_posts(spark, data_dir))


def daily_sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per day and sentiment value, with the day's share."""
    return analytics.daily_sentiment_distribution(stored_posts(spark, data_dir))


def area_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts and mean sentiment per tenth-of-a-degree cell and day."""
    return analytics.area_daily_sentiment(stored_posts(spark, data_dir))


def approx_term_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms used by at least one percent of stored posts, with post counts."""
    return analytics.approx_term_heavy_hitters(stored_posts(spark, data_dir))


def post_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight spatial clusters of stored post locations (iterated nearest centre)."""
    return location_clusters(stored_posts(spark, data_dir), k=8, max_rounds=100)


def station_day_weather(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Weather of listed stations with numeric max temperature and rainfall, by day."""
    st = stations_clean(stations).select(F.col("id").alias("station_id"), "lat", "lon")
    rows = (weather.select("station_id", parse_day("date").alias("day"),
                           measure("max_temp").alias("max_temperature"),
                           measure("rainfall").alias("rainfall"))
            .where(F.col("day").isNotNull() & F.col("max_temperature").isNotNull()
                   & F.col("rainfall").isNotNull()))
    return rows.join(st, "station_id")


def post_nearest_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post with the same-day weather of its nearest reporting station."""
    posts = stored_posts(spark, data_dir)
    wx = station_day_weather(read_table(spark, data_dir, "weather_rows"),
                             read_table(spark, data_dir, "stations"))
    return nearest_station_weather(posts, wx)


def sentiment_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored post sentiment by rainfall band of the nearest station's same-day weather."""
    posts = stored_posts(spark, data_dir)
    near = post_nearest_station_weather(spark, data_dir)
    joined = near.join(posts.select("fid", "sentiment"), "fid")
    return (joined.groupBy(analytics.rainfall_band(F.col("rainfall")).alias("band"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg(F.col("sentiment").try_cast("double")).alias("mean_sentiment"),
                 F.avg("distance_km").alias("mean_distance_km"))
            .where(F.col("band").isNotNull()))


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------

_STORED_SQL = """(SELECT * FROM post_features QUALIFY row_number() OVER (
    PARTITION BY fid ORDER BY TRY_CAST("timestamp" AS TIMESTAMPTZ), text, tokens, sentiment,
    "timestamp", location, lat, lon, day) = 1)"""

_TERMS_SQL = f"(SELECT fid, day, CAST(json(tokens) AS VARCHAR[]) AS terms FROM {_STORED_SQL})"

POST_TABLE_DEDUP_SQL = f"SELECT * FROM {_STORED_SQL}"

TERM_COUNTS_SQL = f"""
SELECT term, count(*) AS occurrences, count(DISTINCT fid) AS posts
FROM (SELECT fid, unnest(terms) AS term FROM {_TERMS_SQL})
GROUP BY term"""

DAILY_TOP_TERMS_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, term, posts FROM (
  SELECT day, term, posts, row_number() OVER (PARTITION BY day ORDER BY posts DESC, term) AS rank
  FROM (SELECT day, term, count(*) AS posts
        FROM (SELECT DISTINCT fid, day, unnest(terms) AS term FROM {_TERMS_SQL})
        GROUP BY day, term))
WHERE rank <= 10"""

POST_TFIDF_SQL = f"""
WITH t AS {_TERMS_SQL},
n AS (SELECT count(*) AS n FROM t),
tf AS (SELECT fid, term, count(*) / any_value(len) AS tf
       FROM (SELECT fid, len(terms) AS len, unnest(terms) AS term FROM t WHERE len(terms) > 0)
       GROUP BY fid, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT fid, term, tf, ln(n.n / df.df) AS idf, tf * ln(n.n / df.df) AS tfidf
FROM tf JOIN df USING (term), n"""

TERM_COOCCURRENCE_SQL = f"""
WITH d AS (SELECT DISTINCT fid, unnest(terms) AS term FROM {_TERMS_SQL})
SELECT a.term AS term_a, b.term AS term_b, count(*) AS posts
FROM d a JOIN d b ON a.fid = b.fid AND a.term < b.term
GROUP BY 1, 2 HAVING count(*) >= 5"""

DAILY_SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT day, sentiment, posts, posts / sum(posts) OVER (PARTITION BY day) AS share
FROM (SELECT day, TRY_CAST(sentiment AS DOUBLE) AS sentiment, count(*) AS posts
      FROM {_STORED_SQL} GROUP BY 1, 2)"""

AREA_DAILY_SENTIMENT_SQL = f"""
SELECT day, CAST(floor(lat * 10) AS INTEGER) AS cell_y, CAST(floor(lon * 10) AS INTEGER) AS cell_x,
       count(*) AS posts, avg(TRY_CAST(sentiment AS DOUBLE)) AS mean_sentiment
FROM {_STORED_SQL} GROUP BY 1, 2, 3"""

_STATION_DAYS_SQL = r"""(
  SELECT w.station_id, TRY_STRPTIME(w.date, '%Y-%m-%d')::DATE AS day,
         s.lat, s.lon,
         CASE WHEN w.max_temp = 'Calm' THEN 0.0 ELSE TRY_CAST(w.max_temp AS DOUBLE) END AS max_temperature,
         CASE WHEN w.rainfall = 'Calm' THEN 0.0 ELSE TRY_CAST(w.rainfall AS DOUBLE) END AS rainfall
  FROM weather_rows w JOIN (
    SELECT DISTINCT id,
           TRY_CAST(regexp_replace("lat", '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) AS lat,
           TRY_CAST(regexp_replace("lon", '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) AS lon
    FROM (SELECT DISTINCT * FROM stations)) s ON w.station_id = s.id
  WHERE regexp_full_match(w.date, '\d{4}-\d{1,2}-\d{1,2}'))"""

POST_NEAREST_STATION_WEATHER_SQL = f"""
WITH sd AS (SELECT * FROM {_STATION_DAYS_SQL}
            WHERE day IS NOT NULL AND max_temperature IS NOT NULL AND rainfall IS NOT NULL),
p AS (SELECT fid, day, lat, lon FROM {_STORED_SQL})
SELECT fid, day, station_id, distance_km, max_temperature, rainfall FROM (
  SELECT p.fid, p.day, sd.station_id, sd.max_temperature, sd.rainfall,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(sd.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(sd.lat))
             * pow(sin((radians(sd.lon) - radians(p.lon)) / 2), 2)))) AS distance_km
  FROM p JOIN sd ON p.day = sd.day)
QUALIFY row_number() OVER (PARTITION BY fid ORDER BY distance_km, station_id) = 1"""

SENTIMENT_BY_WEATHER_BAND_SQL = f"""
WITH near AS ({POST_NEAREST_STATION_WEATHER_SQL})
SELECT band, count(*) AS posts, avg(TRY_CAST(s.sentiment AS DOUBLE)) AS mean_sentiment,
       avg(distance_km) AS mean_distance_km
FROM (SELECT *, CASE WHEN rainfall = 0 THEN 'dry' WHEN rainfall > 0 AND rainfall <= 5 THEN 'light'
                     WHEN rainfall > 5 THEN 'wet' END AS band FROM near) n
JOIN {_STORED_SQL} s USING (fid)
WHERE band IS NOT NULL GROUP BY band"""


def term_sentiment(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Mean stored sentiment of the posts using each term, for terms in ``min_posts`` posts."""
    stored = stored_posts(spark, data_dir)
    per_post = stored.select(F.explode(F.array_distinct(F.from_json("tokens", "array<string>")))
                             .alias("term"), F.col("sentiment").try_cast("double").alias("s"))
    return (per_post.groupBy("term")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("s").alias("mean_sentiment"))
            .where(F.col("posts") >= min_posts))


def sentiment_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored post sentiment by the nearest station's same-day maximum temperature band."""
    posts = stored_posts(spark, data_dir)
    near = post_nearest_station_weather(spark, data_dir)
    band = (F.when(F.col("max_temperature") < 15, "cool")
            .when(F.col("max_temperature") < 25, "mild")
            .when(F.col("max_temperature") < 35, "warm")
            .otherwise("hot"))
    return (near.join(posts.select("fid", "sentiment"), "fid")
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg(F.col("sentiment").try_cast("double")).alias("mean_sentiment"),
                 F.avg("max_temperature").alias("mean_max_temperature")))


SENTIMENT_BY_TEMPERATURE_BAND_SQL = f"""
SELECT CASE WHEN max_temperature < 15 THEN 'cool' WHEN max_temperature < 25 THEN 'mild'
            WHEN max_temperature < 35 THEN 'warm' ELSE 'hot' END AS band,
       count(*) AS posts, avg(TRY_CAST(s.sentiment AS DOUBLE)) AS mean_sentiment,
       avg(max_temperature) AS mean_max_temperature
FROM ({POST_NEAREST_STATION_WEATHER_SQL}) JOIN {_STORED_SQL} s USING (fid) GROUP BY band"""

TERM_SENTIMENT_SQL = f"""
SELECT term, count(*) AS posts, avg(TRY_CAST(sentiment AS DOUBLE)) AS mean_sentiment
FROM (SELECT DISTINCT fid, sentiment, unnest(CAST(json(tokens) AS VARCHAR[])) AS term
      FROM {_STORED_SQL})
GROUP BY term HAVING count(*) >= 5"""


def daily_area_weather_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and tenth-of-a-degree cell: stored posts, their mean sentiment, and the
    mean same-day rainfall and maximum temperature at the posts' nearest stations."""
    posts = stored_posts(spark, data_dir)
    near = post_nearest_station_weather(spark, data_dir).select("fid", "max_temperature", "rainfall")
    return (posts.join(near, "fid", "left")
            .groupBy("day", F.floor(F.col("lat") * 10).cast("int").alias("cell_y"),
                     F.floor(F.col("lon") * 10).cast("int").alias("cell_x"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg(F.col("sentiment").try_cast("double")).alias("mean_sentiment"),
                 F.count("rainfall").alias("posts_with_weather"),
                 F.avg("rainfall").alias("mean_rainfall"),
                 F.avg("max_temperature").alias("mean_max_temperature")))


DAILY_AREA_WEATHER_SENTIMENT_SQL = f"""
WITH near AS ({POST_NEAREST_STATION_WEATHER_SQL})
SELECT s.day, CAST(floor(s.lat * 10) AS INTEGER) AS cell_y, CAST(floor(s.lon * 10) AS INTEGER) AS cell_x,
       count(*) AS posts, avg(TRY_CAST(s.sentiment AS DOUBLE)) AS mean_sentiment,
       count(n.rainfall) AS posts_with_weather, avg(n.rainfall) AS mean_rainfall,
       avg(n.max_temperature) AS mean_max_temperature
FROM {_STORED_SQL} s LEFT JOIN near n USING (fid)
GROUP BY 1, 2, 3"""
