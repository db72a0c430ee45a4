"""Reports that relate people, places, weather and sources to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomood.operators import people
from geomood.operators.reconciliation import reconcile
from geomood.operators.regression import least_squares
from geomood.operators.statuses import geotagged_statuses
from geomood.plans.archive import posts_from_view_rows
from geomood.plans.status_reports import _FIRST_SQL, _GEO_SQL, _TS_SQL
from geomood.plans.stored_posts import post_nearest_station_weather, stored_posts
from geomood.sources.tables import read_table


def area_movement_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between grid cells, from authors' consecutive posts at most a day apart."""
    return people.movement_flows(people.located_first_posts(read_table(spark, data_dir, "statuses")))


def area_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which far more people than usual post from a grid cell."""
    return people.event_days(people.located_first_posts(read_table(spark, data_dir, "statuses")))


def post_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post id in the feed, the view dumps or the stored table, with its rows in each.

    Shows posts that were never stored, stored repeatedly or stored with another text.
    """
    feed = geotagged_statuses(read_table(spark, data_dir, "statuses"))
    return reconcile({
        "feed_rows": feed.select(F.col("id").cast("string").alias("id"), "text"),
        "dump_rows": posts_from_view_rows(spark, data_dir),
        "stored_rows": read_table(spark, data_dir, "post_features").withColumnRenamed("fid", "id")})


def sentiment_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of the day's maximum temperature and rainfall on stored sentiment, taken together."""
    sentiment = F.col("sentiment").try_cast("double")
    posts = (stored_posts(spark, data_dir).select("fid", sentiment.alias("sentiment"))
             .where(F.abs("sentiment") < float("inf")))
    near = post_nearest_station_weather(spark, data_dir).select("fid", "max_temperature", "rainfall")
    return least_squares(posts.join(near, "fid"), "sentiment", "max_temperature", "rainfall")


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------

_PEOPLE_SQL = f"""(
SELECT id, "user".id AS user_id, {_TS_SQL} AS ts,
       CAST(floor(geo.coordinates[1] * 10) AS INTEGER) AS y, CAST(floor(geo.coordinates[2] * 10) AS INTEGER) AS x
FROM {_FIRST_SQL}
WHERE {_GEO_SQL} AND NOT (geo.coordinates[1] = 0 AND geo.coordinates[2] = 0)
  AND "user".id IS NOT NULL AND ({_TS_SQL}) IS NOT NULL)"""

AREA_MOVEMENT_FLOWS_SQL = f"""
SELECT from_y, from_x, to_y, to_x, count(*) AS trips, count(DISTINCT user_id) AS authors
FROM (SELECT user_id, ts, y AS to_y, x AS to_x, lag(ts) OVER w AS before, lag(y) OVER w AS from_y,
             lag(x) OVER w AS from_x
      FROM {_PEOPLE_SQL} WINDOW w AS (PARTITION BY user_id ORDER BY ts, id))
WHERE (from_y <> to_y OR from_x <> to_x) AND ts - before <= INTERVAL 24 HOUR
GROUP BY ALL"""

AREA_EVENT_DAYS_SQL = f"""
WITH people AS (SELECT CAST(ts AS DATE) AS day, y, x, count(DISTINCT user_id) AS people
                FROM {_PEOPLE_SQL} GROUP BY ALL),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM people),
filled AS (SELECT c.day, k.y, k.x, coalesce(p.people, 0) AS people
           FROM calendar c CROSS JOIN (SELECT DISTINCT y, x FROM people) k
           LEFT JOIN people p ON p.day = c.day AND p.y = k.y AND p.x = k.x)
SELECT day, y AS cell_y, x AS cell_x, people, usual
FROM (SELECT *, avg(people) OVER w AS usual, stddev_pop(people) OVER w AS sd
      FROM filled WINDOW w AS (PARTITION BY y, x))
WHERE people >= 3 AND people > usual + 3 * sd"""
