"""Reports that relate people, places, weather and sources, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomood import schemas
from geomood.operators import people
from geomood.operators.reconciliation import reconcile
from geomood.operators.regression import least_squares

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def statuses(spark, posts):
    """Made-up deliveries of (id, user, hours after START, lat, lon)."""
    rows = [(i, str(i), "x", "en", (START + dt.timedelta(hours=h)).strftime("%a %b %d %H:%M:%S +0000 %Y"),
             ("Point", [lat, lon]), None, None, (user, "u"), START + dt.timedelta(days=9))
            for i, user, h, lat, lon in posts]
    return spark.createDataFrame(rows, schemas.STATUS)


def test_flows_follow_authors_for_a_day(spark):
    made = statuses(spark, [
        (1, 7, 0, -33.85, 151.25), (2, 7, 24, -33.95, 151.25),       # exactly 24 hours: a trip
        (3, 7, 48.001, -33.85, 151.25),                                # longer: none
        (4, 7, 48.5, -33.85, 151.25), (5, 7, 49.2, -33.95, 151.25),  # the same cell, then there again
        (6, 8, 1, 0.0, 0.0), (7, 8, 2, -33.95, 151.25), (8, 8, 2, -33.85, 151.25)])  # equal times: by id
    again = made.unionByName(made.withColumn("received_at", F.col("received_at") + F.expr("interval 1 hour")))
    for rows in (made, again):
        got = people.movement_flows(people.located_first_posts(rows)).collect()
        assert sorted(map(tuple, got)) == [(-340, 1512, -339, 1512, 1, 1), (-339, 1512, -340, 1512, 2, 1)]


def test_event_days_count_people_and_empty_days(spark):
    busy = [(100 + u, u, 24 * 30, -33.85, 151.25) for u in range(4)]
    usual = [(200 + d, 1, 24 * d, -33.85, 151.25) for d in range(0, 60, 5)]
    one_account = [(300 + i, 9, 24 * 10 + i / 10, -35.05, 149.05) for i in range(20)]
    got = people.event_days(people.located_first_posts(statuses(spark, busy + usual + one_account))).collect()
    counts = np.zeros(56)
    counts[::5] = 1
    counts[30] = 4
    assert [(r.day, r.cell_y, r.cell_x, r.people) for r in got] == [(dt.date(2024, 1, 31), -339, 1512, 4)]
    assert got[0].usual == pytest.approx(counts.mean()) and 4 > counts.mean() + 3 * counts.std()


def test_reconciliation_of_odd_texts(spark):
    one = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "X"), ("b", None)], "id string, text string")
    other = spark.createDataFrame([("a", "x "), ("b", ""), ("c", None)], "id string, text string")
    got = {r.id: tuple(r)[1:] for r in reconcile({"left": one, "right": other}).collect()}
    assert got == {"a": (3, 1, 3), "b": (1, 1, 1), "c": (0, 1, 0)}


def test_least_squares_equals_numpy(spark):
    random = np.random.default_rng(3)
    u, v = random.normal(20, 8, 300), random.exponential(4, 300)
    y = 1.5 + 0.02 * u - 0.1 * v + random.normal(0, 1, 300)
    x = np.column_stack([np.ones(300), u, v])
    want, residual = np.linalg.lstsq(x, y)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * residual[0] / 297)
    rows = spark.createDataFrame(list(zip(*(c.tolist() for c in (y, u, v)))), "y double, u double, v double")
    got = least_squares(rows, "y", "u", "v").collect()
    assert [r.term for r in got] == ["intercept", "u", "v"] and {r.posts for r in got} == {300}
    assert np.allclose([r.coefficient for r in got], want) and np.allclose([r.std_error for r in got], errors)
    raised = least_squares(rows.withColumn("y", F.col("y") + 1), "y", "u", "v").collect()
    assert np.allclose([r.coefficient for r in raised], want + [1, 0, 0])
    assert least_squares(rows.limit(3), "y", "u", "v").count() == 0
    assert least_squares(rows.withColumn("v", 3 * F.col("u") + 1), "y", "u", "v").count() == 0
    assert least_squares(rows.withColumn("v", F.lit(0.1)), "y", "u", "v").count() == 0
