"""Property-based round trips of the layout conversions (generated rows).

All rows are generated for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as S
from pyspark.sql import functions as F
from geomood.operators import weather as wx

coord = S.floats(min_value=-180, max_value=180, allow_nan=False, allow_infinity=False) | \
    S.sampled_from([0.0, 1e-4, -1e-4, 1e7, 123456789.123])
text = S.text(min_size=0, max_size=30)
instant = S.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1)) \
    .map(lambda d: d.replace(microsecond=(d.microsecond // 1000) * 1000, tzinfo=dt.timezone.utc))
post = S.tuples(S.from_regex(r"[0-9]{1,19}", fullmatch=True), instant, coord, coord, text,
                S.lists(text, max_size=4), S.sampled_from([0.0, 1.0, 2.0, 0.25, 4.0]))

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


observation = S.tuples(S.from_regex(r"0[0-9]{5}", fullmatch=True),
                       S.from_regex(r"20[0-9]{2}-[1-9]-[1-9]", fullmatch=True),
                       coord, coord, coord, coord, coord, coord)


@SETTINGS
@given(S.lists(observation, min_size=1, max_size=20))
def test_weather_json_and_features_round_trip(spark, rows):
    obs = spark.createDataFrame(rows, "station_id string, date string, lat double, lon double, "
                                      "max_temperature double, rainfall double, "
                                      "max_wind_speed double, mslp double")
    back = wx.weather_from_json(wx.weather_to_json(obs).select(F.col("json").alias("line")))
    assert back.exceptAll(obs).count() == 0 and obs.exceptAll(back).count() == 0
    feat = wx.weather_from_features(wx.weather_to_features(obs))
    assert feat.exceptAll(obs).count() == 0 and obs.exceptAll(feat).count() == 0
