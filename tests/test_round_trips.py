"""Layout conversions read back to what they were built from.

Rows built inside the tests are made up for them.
"""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from geomood.operators import features as ft, statuses as st, weather as wx
from geomood.plans import weather_reports as W


def test_post_features_round_trip(spark, data_root):
    statuses = spark.read.parquet(f"{data_root}/odd/statuses.parquet")
    posts = st.posts_from_statuses(st.geotagged_statuses(statuses))
    back = ft.posts_from_features(ft.posts_to_features(posts))
    want = posts.withColumn("ts", F.date_trunc("millisecond", "ts"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_weather_json_round_trip(spark, data_root):
    obs = W.weather_observations(spark, f"{data_root}/odd")
    lines = wx.weather_to_json(obs).select(F.col("json").alias("line"))
    back = wx.weather_from_json(lines)
    assert back.exceptAll(obs).count() == 0 and obs.exceptAll(back).count() == 0


def test_weather_features_round_trip(spark, data_root):
    obs = W.weather_observations(spark, f"{data_root}/odd")
    back = wx.weather_from_features(wx.weather_to_features(obs))
    assert back.exceptAll(obs).count() == 0 and obs.exceptAll(back).count() == 0


def test_report_record_layout(spark):
    df = spark.createDataFrame(
        [("5", "2024-01-01T09:30:00.000Z", -37.81, 0.0001, "Rain again", ["again", "rain"], 2.0)],
        "id string, t string, lat double, lon double, text string, tokens array<string>, "
        "sentiment double").withColumn("ts", F.col("t").cast("timestamp"))
    report = ft.posts_report(df).first().report
    assert report.split("\n") == ["ID:5", " Lat:-37.81", " Longi:1.0E-4",
                                  " date:2024-01-01T09:30:00.000Z", " text:Rain again",
                                  " tokens:[again, rain]", " sentiment:2.0"]


def test_report_prints_nulls_as_null(spark):
    df = spark.createDataFrame([("7", None, None, None, None, ["a", None], None)],
                               "id string, ts timestamp, lat double, lon double, text string, "
                               "tokens array<string>, sentiment double")
    assert ft.posts_report(df).first().report.split("\n") == [
        "ID:7", " Lat:null", " Longi:null", " date:null", " text:null", " tokens:[a, null]",
        " sentiment:null"]


def test_csv_with_swapped_columns_is_refused(spark, data_root, workdir):
    from geomood.schemas import WEATHER_CSV_HEADERS
    from geomood.sources import raw
    swapped = list(WEATHER_CSV_HEADERS)
    swapped[-1], swapped[-2] = swapped[-2], swapped[-1]
    rows = spark.read.parquet(f"{data_root}/sf0.001/weather_rows.parquet")
    rows.select(*[F.col(n).alias(h) for n, h in swapped]).write.option("header", "true").csv(f"{workdir}/wx")
    with pytest.raises(Exception, match="CSV header"):
        raw.read_weather_csv(spark, f"{workdir}/wx").collect()
    spark.createDataFrame([("1", "2", "3", "x")], "id string, lon string, lat string, name string").write.option(
        "header", "true").csv(f"{workdir}/st")
    with pytest.raises(Exception, match="CSV header"):
        raw.read_station_csv(spark, f"{workdir}/st").collect()


def test_weather_csv_and_station_csv_fixed_schema(spark, data_root, workdir):
    from geomood.schemas import WEATHER_CSV_HEADERS
    from geomood.sources import raw
    rows = spark.read.parquet(f"{data_root}/odd/weather_rows.parquet")
    (rows.select(*[F.col(n).alias(h) for n, h in WEATHER_CSV_HEADERS])
     .write.option("header", "true").option("quoteAll", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{workdir}/wx"))
    back = raw.read_weather_csv(spark, f"{workdir}/wx")
    assert back.count() == rows.count()
    assert back.select("station_id", "date", "gust_dir").exceptAll(
        rows.select("station_id", "date", "gust_dir")).count() == 0
    calm = rows.where(F.col("wind_speed_9am") == "Calm").count()
    assert back.where(F.col("wind_speed_9am") == 0.0).count() >= calm
    stations = spark.read.parquet(f"{data_root}/odd/stations.parquet")
    (stations.write.option("header", "true").option("quoteAll", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{workdir}/st"))
    st_back = raw.read_station_csv(spark, f"{workdir}/st")
    assert sorted(r.id for r in st_back.collect()) == sorted(r.id for r in stations.collect())
    assert st_back.where(F.col("lat").isNull() | F.col("lon").isNull()).count() == 0
