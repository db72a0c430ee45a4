"""Daily weather: station join, typed observations, layouts and summaries.

Weather rows arrive as text.  Station ids are compared as exact text so
leading zeros matter; wind speeds may read ``Calm`` (0.0); dates have
unpadded month and day (``2024-04-2``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomood import schemas
from geomood.functions import geo
from geomood.functions import jsonvar as J
from geomood.functions.built import once_per_context
from geomood.functions.times import parse_day

WEATHER_REASONS = ["unknown_station", "bad_date", "missing_measure"]
DOC_REASONS = ["not_json", "bad_station", "bad_key", "bad_location", "bad_measure"]


def measure(col: Column | str) -> Column:
    """A measure read as a double: ``Calm`` is 0.0, other non-numeric text null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "Calm", F.lit(0.0)).otherwise(c.try_cast("double"))


def stations_clean(stations: DataFrame) -> DataFrame:
    """Stations with trimmed numeric coordinates; identical repeats once."""
    return stations.distinct().select(
        "id", "name", geo.trimmed_double("lat").alias("lat"),
        geo.trimmed_double("lon").alias("lon"))


def weather_station_join(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner equi-join on the station id as exact text, both sides as given.

    Stations are the small side; the planner broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    cols = ["station_id", "date", "max_temp", "rainfall", "gust_speed", "mslp_9am"]
    return (weather.select(*cols)
            .join(stations.select(F.col("id").alias("station_id"), "name", "lat", "lon"),
                  "station_id", "inner"))


def _required_ok() -> Column:
    cond = F.lit(True)
    for raw, _ in schemas.REQUIRED_MEASURES:
        cond = cond & measure(raw).isNotNull()
    return cond


def weather_observations(joined: DataFrame) -> DataFrame:
    """Joined rows narrowed to the eight observation fields, all required."""
    return joined.where(_required_ok()).select(
        "station_id", "date",
        geo.trimmed_double("lat").alias("lat"), geo.trimmed_double("lon").alias("lon"),
        *[measure(raw).alias(name) for raw, name in schemas.REQUIRED_MEASURES])


def georeference(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Typed, geo-referenced observations, one per (station_id, day).

    Rows of unknown stations, with an unreadable date or a missing measure
    are left out (``weather_rejects`` lists them).  Repeated rows for a
    station and day are identical; the smallest one is kept so the result
    is deterministic even if they are not.
    """
    st = stations_clean(stations).select(F.col("id").alias("station_id"), "lat", "lon")
    rows = (weather.select("station_id", "date",
                           *[measure(raw).alias(name) for raw, name in schemas.REQUIRED_MEASURES],
                           parse_day("date").alias("day"))
            .where(F.col("day").isNotNull())
            .where(F.col("max_temperature").isNotNull() & F.col("rainfall").isNotNull()
                   & F.col("max_wind_speed").isNotNull() & F.col("mslp").isNotNull()))
    joined = rows.join(st, "station_id", "inner")
    value_cols = ["date", "lat", "lon", "max_temperature", "rainfall", "max_wind_speed", "mslp"]
    one = (joined.groupBy("station_id", "day")
           .agg(F.min(F.struct(*value_cols)).alias("_v"))
           .select("station_id", "day", *[F.col(f"_v.{c}").alias(c) for c in value_cols]))
    return one.select(
        "station_id", "date", "day", "lat", "lon",
        geo.wkt_point("lon", "lat").alias("location"),
        "max_temperature", "rainfall", "max_wind_speed", "mslp")


def weather_rejects(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Weather rows the geo-referencing job sets aside, with the first reason."""
    known = stations.select(F.col("id").alias("station_id")).distinct().withColumn("_known", F.lit(True))
    flagged = weather.join(known, "station_id", "left")
    missing = ~_required_ok()
    reason = (F.when(F.col("_known").isNull(), "unknown_station")
              .when(parse_day("date").isNull(), "bad_date")
              .when(missing, "missing_measure"))
    return (flagged.select("station_id", "date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def weather_to_json(obs: DataFrame) -> DataFrame:
    """``(station_id, date, json)`` with the time-keyed weather document."""
    doc = F.struct(
        F.col("station_id").alias("stationId"),
        F.array(F.col("date")).alias("key"),
        F.struct(F.array(F.col("lat"), F.col("lon")).alias("location"),
                 F.col("max_temperature").alias("maxTemperature"),
                 F.col("rainfall").alias("rainfall"),
                 F.col("max_wind_speed").alias("maxwindspeed"),
                 F.col("mslp").alias("mslp")).alias("value"))
    return obs.select("station_id", "date", F.to_json(doc).alias("json"))


def _doc_checks(d: Column) -> Column:
    measures_ok = F.lit(True)
    for key in ("maxTemperature", "rainfall", "maxwindspeed", "mslp"):
        measures_ok = measures_ok & J.is_number_or_numeric_string(d, f"$.value.{key}")
    reason = (F.when(~J.is_object(d), "not_json")
              .when(~J.is_string(d, "$.stationId"), "bad_station")
              .when(~J.is_string(d, "$.key[0]"), "bad_key")
              .when(~J.is_number_pair(d, "$.value.location"), "bad_location")
              .when(~measures_ok, "bad_measure"))
    return F.struct(d.alias("doc"), reason.alias("reason"))


@once_per_context
def _checked_doc(line_col: str) -> Column:
    text = F.regexp_replace(F.col(line_col), r"^[ \t\n\r\f]+|[ \t\n\r\f]+$", "")
    return J.bind(J.parse(text), _doc_checks)


def parse_weather_docs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse weather JSON lines once and record the first failed test."""
    checked = _checked_doc(line_col)
    return (lines.withColumn("_checked", checked)
            .withColumns({"_doc": F.col("_checked.doc"), "_reason": F.col("_checked.reason")})
            .drop("_checked"))


def weather_from_json(lines: DataFrame) -> DataFrame:
    """Accepted weather JSON lines as typed observations; integers widen to doubles."""
    d = F.col("_doc")
    return parse_weather_docs(lines).where(F.col("_reason").isNull()).select(
        J.get_string(d, "$.stationId").alias("station_id"),
        J.get_string(d, "$.key[0]").alias("date"),
        J.get_double(d, "$.value.location[0]").alias("lat"),
        J.get_double(d, "$.value.location[1]").alias("lon"),
        J.get_double(d, "$.value.maxTemperature").alias("max_temperature"),
        J.get_double(d, "$.value.rainfall").alias("rainfall"),
        J.get_double(d, "$.value.maxwindspeed").alias("max_wind_speed"),
        J.get_double(d, "$.value.mslp").alias("mslp"))


def weather_doc_rejects(lines: DataFrame) -> DataFrame:
    """Weather JSON lines the reader rejects, with the first reason."""
    return (parse_weather_docs(lines).where(F.col("_reason").isNotNull())
            .select("line", F.col("_reason").alias("reason")))


def weather_to_features(obs: DataFrame) -> DataFrame:
    """Observations in the point-feature layout keyed by station."""
    return obs.select(
        F.col("station_id").alias("fid"),
        geo.wkt_point("lon", "lat").alias("location"),
        "date",
        F.col("max_temperature").alias("maxTemperature"),
        "rainfall",
        F.col("max_wind_speed").alias("maxwindspeed"),
        "mslp", "lat", "lon",
        parse_day("date").alias("day"))


def weather_from_features(features: DataFrame) -> DataFrame:
    """Weather feature rows back to observations; the station is the feature id."""
    return features.select(
        F.col("fid").alias("station_id"), "date",
        geo.wkt_y("location").alias("lat"), geo.wkt_x("location").alias("lon"),
        F.col("maxTemperature").alias("max_temperature"), "rainfall",
        F.col("maxwindspeed").alias("max_wind_speed"), "mslp")


def daily_observations(weather: DataFrame, measures: list[str] = schemas.WEATHER_NUMERIC_COLUMNS) -> DataFrame:
    """Weather rows with repeats collapsed, day parsed and the given measures typed.

    Rows of one station and date are copies of each other, so only the
    columns asked for are read and shuffled.
    """
    return weather.select("station_id", "date", *measures).distinct().select(
        "station_id", parse_day("date").alias("day"), *[measure(c).alias(c) for c in measures])


def monthly_summary(obs: DataFrame) -> DataFrame:
    """Per station and calendar month: days, extremes, rain and mean pressure."""
    month = F.date_format("day", "yyyy-MM")
    return (obs.where(F.col("day").isNotNull()).withColumn("month", month)
            .groupBy("station_id", "month")
            .agg(F.count_distinct("day").alias("days"),
                 F.max("max_temp").alias("max_temperature"),
                 F.min("min_temp").alias("min_temperature"),
                 F.coalesce(F.sum("rainfall"), F.lit(0.0)).alias("rainfall_total"),
                 F.count_distinct(F.when(F.col("rainfall") > 0, F.col("day"))).alias("rain_days"),
                 F.avg("mslp_9am").alias("mean_mslp")))


def missing_days(weather: DataFrame) -> DataFrame:
    """Days without a row between each station's first and last observed day."""
    days = (weather.select("station_id", parse_day("date").alias("day"))
            .where(F.col("day").isNotNull()))
    spans = days.groupBy("station_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("station_id", F.explode(
        F.sequence("first", "last", F.expr("interval 1 day"))).alias("day"))
    return calendar.join(days, ["station_id", "day"], "left_anti")


def rolling_rainfall(obs: DataFrame, days: int = 7) -> DataFrame:
    """Rainfall over the ``days`` calendar days ending on each observed day.

    The window is partitioned by station; a station holds at most one row
    per calendar day after the per-day aggregate, so no task gets more than
    one station's history.
    """
    per_day = (obs.where(F.col("day").isNotNull())
               .groupBy("station_id", "day")
               .agg(F.sum("rainfall").alias("_rain"), F.count("rainfall").alias("_n")))
    w = (Window.partitionBy("station_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return per_day.select(
        "station_id", "day",
        F.coalesce(F.sum("_rain").over(w), F.lit(0.0)).alias("rain_7d"),
        F.sum(F.when(F.col("_n") > 0, 1).otherwise(0)).over(w).cast("int").alias("days_7d"))


def anomalies(obs: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Days whose max temperature is more than ``threshold`` deviations off the month mean."""
    month = F.date_format("day", "yyyy-MM")
    w = Window.partitionBy("station_id", "month")
    base = (obs.where(F.col("day").isNotNull() & F.col("max_temp").isNotNull())
            .withColumn("month", month)
            .withColumn("month_mean", F.avg("max_temp").over(w))
            .withColumn("_sd", F.stddev_pop("max_temp").over(w)))
    return (base.where((F.col("_sd") > 0)
                       & (F.abs(F.col("max_temp") - F.col("month_mean")) > threshold * F.col("_sd")))
            .select("station_id", "day", F.col("max_temp").alias("max_temperature"),
                    "month_mean", ((F.col("max_temp") - F.col("month_mean")) / F.col("_sd")).alias("z")))


def station_coverage(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Listed stations without rows, and row counts of unlisted station ids."""
    listed = stations.select(F.col("id").alias("station_id")).distinct().withColumn("_listed", F.lit(True))
    counts = weather.groupBy("station_id").agg(F.count(F.lit(1)).alias("_rows"))
    both = listed.join(counts, "station_id", "full_outer")
    return (both.select(
        "station_id",
        F.when(F.col("_rows").isNull(), "no_observations")
        .when(F.col("_listed").isNull(), "not_listed").alias("issue"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows"))
        .where(F.col("issue").isNotNull()))


def max_temperature_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily maximum temperature."""
    q = F.percentile_approx("max_temp", [0.1, 0.5, 0.9], accuracy)
    return (obs.where(F.col("max_temp").isNotNull()).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("station_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))
