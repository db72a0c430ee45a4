"""Queries over daily weather rows, station lists and weather documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomood.operators import weather as wx
from geomood.sources.tables import read_table


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_rows")


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_docs")


def weather_station_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows joined to station rows by exact station id, both as text."""
    return wx.weather_station_join(_weather(spark, data_dir), _stations(spark, data_dir))


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows narrowed to the eight observation fields, all required."""
    return wx.weather_observations(weather_station_join(spark, data_dir))


def weather_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations as time-keyed weather JSON lines."""
    return wx.weather_to_json(weather_observations(spark, data_dir))


def weather_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations in the point-feature layout keyed by station."""
    return wx.weather_to_features(weather_observations(spark, data_dir))


def weather_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather feature rows back to observations."""
    return wx.weather_from_features(weather_to_features(spark, data_dir))


def weather_georeference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations with station coordinates, one per station and day."""
    return wx.georeference(_weather(spark, data_dir), _stations(spark, data_dir))


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows the geo-referencing job sets aside, with the first reason."""
    return wx.weather_rejects(_weather(spark, data_dir), _stations(spark, data_dir))


def weather_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted weather JSON lines as typed observations."""
    return wx.weather_from_json(_docs(spark, data_dir))


def weather_doc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather JSON lines the reader rejects, with the first reason."""
    return wx.weather_doc_rejects(_docs(spark, data_dir))


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily weather summarised per calendar month."""
    return wx.monthly_summary(wx.daily_observations(_weather(spark, data_dir), ["max_temp", "min_temp", "rainfall", "mslp_9am"]))


def weather_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a row inside each station's observed period."""
    return wx.missing_days(_weather(spark, data_dir))


def weather_rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's rainfall over the seven days ending on each observed day."""
    return wx.rolling_rainfall(wx.daily_observations(_weather(spark, data_dir), ["rainfall"]))


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station days whose maximum temperature is over 2.5 deviations from the month mean."""
    return wx.anomalies(wx.daily_observations(_weather(spark, data_dir), ["max_temp"]))


def station_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stations without rows and unlisted stations with rows."""
    return wx.station_coverage(_weather(spark, data_dir), _stations(spark, data_dir))


def weather_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's 10th, 50th and 90th percentile of daily maximum temperature."""
    return wx.max_temperature_quantiles(wx.daily_observations(_weather(spark, data_dir), ["max_temp"]))


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------

def _measure_sql(col: str) -> str:
    return f"CASE WHEN {col} = 'Calm' THEN 0.0 ELSE TRY_CAST({col} AS DOUBLE) END"


def _trimmed_sql(col: str) -> str:
    return f"TRY_CAST(regexp_replace({col}, '^[ \\t\\r\\n\\f]+|[ \\t\\r\\n\\f]+$', '', 'g') AS DOUBLE)"


_DAY_SQL = ("CASE WHEN regexp_full_match(date, '\\d{4}-\\d{1,2}-\\d{1,2}') "
            "THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE END")

_OBS_SQL = f"""(SELECT station_id, {_DAY_SQL} AS day, {_measure_sql('min_temp')} AS min_temp,
       {_measure_sql('max_temp')} AS max_temp, {_measure_sql('rainfall')} AS rainfall,
       {_measure_sql('mslp_9am')} AS mslp_9am
FROM (SELECT DISTINCT * FROM weather_rows))"""

_REQUIRED_SQL = " AND ".join(f"{_measure_sql(c)} IS NOT NULL"
                             for c in ("max_temp", "rainfall", "gust_speed", "mslp_9am"))

WEATHER_STATION_JOIN_SQL = """
SELECT w.station_id, w.date, w.max_temp, w.rainfall, w.gust_speed, w.mslp_9am, s.name, s.lat, s.lon
FROM weather_rows w JOIN stations s ON w.station_id = s.id"""

WEATHER_OBSERVATIONS_SQL = f"""
SELECT station_id, date, {_trimmed_sql('lat')} AS lat, {_trimmed_sql('lon')} AS lon,
       {_measure_sql('max_temp')} AS max_temperature, {_measure_sql('rainfall')} AS rainfall,
       {_measure_sql('gust_speed')} AS max_wind_speed, {_measure_sql('mslp_9am')} AS mslp
FROM ({WEATHER_STATION_JOIN_SQL}) WHERE {_REQUIRED_SQL}"""

WEATHER_REJECTS_SQL = f"""
SELECT station_id, date, reason FROM (
  SELECT station_id, date,
         CASE WHEN station_id NOT IN (SELECT id FROM stations) THEN 'unknown_station'
              WHEN ({_DAY_SQL}) IS NULL THEN 'bad_date'
              WHEN NOT ({_REQUIRED_SQL}) THEN 'missing_measure' END AS reason
  FROM weather_rows) WHERE reason IS NOT NULL"""

WEATHER_MONTHLY_SUMMARY_SQL = f"""
SELECT station_id, strftime(day, '%Y-%m') AS month, count(DISTINCT day) AS days,
       max(max_temp) AS max_temperature, min(min_temp) AS min_temperature,
       coalesce(sum(rainfall), 0.0) AS rainfall_total,
       count(DISTINCT day) FILTER (WHERE rainfall > 0) AS rain_days, avg(mslp_9am) AS mean_mslp
FROM {_OBS_SQL} WHERE day IS NOT NULL GROUP BY 1, 2"""

WEATHER_MISSING_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT station_id, day FROM (SELECT station_id, {_DAY_SQL} AS day
           FROM weather_rows) WHERE day IS NOT NULL),
span AS (SELECT station_id, min(day) AS first, max(day) AS last FROM d GROUP BY 1),
cal AS (SELECT station_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
        FROM span)
SELECT station_id, day FROM cal EXCEPT SELECT station_id, day FROM d"""

WEATHER_ROLLING_RAINFALL_SQL = f"""
WITH o AS (SELECT * FROM {_OBS_SQL} WHERE day IS NOT NULL),
d AS (SELECT DISTINCT station_id, day FROM o)
SELECT d.station_id, d.day, coalesce(sum(o.rainfall), 0.0) AS rain_7d,
       CAST(count(DISTINCT o.day) FILTER (WHERE o.rainfall IS NOT NULL) AS INTEGER) AS days_7d
FROM d JOIN o ON o.station_id = d.station_id AND o.day BETWEEN d.day - 6 AND d.day
GROUP BY 1, 2"""

WEATHER_ANOMALIES_SQL = f"""
WITH o AS (SELECT station_id, day, max_temp, strftime(day, '%Y-%m') AS month
           FROM {_OBS_SQL} WHERE day IS NOT NULL AND max_temp IS NOT NULL),
m AS (SELECT *, avg(max_temp) OVER (PARTITION BY station_id, month) AS month_mean,
             stddev_pop(max_temp) OVER (PARTITION BY station_id, month) AS sd FROM o)
SELECT station_id, day, max_temp AS max_temperature, month_mean, (max_temp - month_mean) / sd AS z
FROM m WHERE sd > 0 AND abs(max_temp - month_mean) > 2.5 * sd"""

STATION_COVERAGE_REPORT_SQL = """
SELECT id AS station_id, 'no_observations' AS issue, 0 AS rows FROM (SELECT DISTINCT id FROM stations)
WHERE id NOT IN (SELECT station_id FROM weather_rows)
UNION ALL
SELECT station_id, 'not_listed' AS issue, count(*) AS rows FROM weather_rows
WHERE station_id NOT IN (SELECT id FROM stations) GROUP BY station_id"""
