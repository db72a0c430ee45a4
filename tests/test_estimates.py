"""Approximate and iterative queries against exact brute-force answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from conftest import duck_frame
from geomood.plans import status_reports as S
from geomood.plans import stored_posts as P
from geomood.plans import weather_reports as W


import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_distinct_users_within_five_percent(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    got = {r.day: r.users for r in S.approx_daily_distinct_users(spark, data).collect()}
    exact = duck_frame(data, """
        SELECT CAST(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS DATE) AS day,
               count(DISTINCT "user".id) AS users
        FROM statuses WHERE try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') IS NOT NULL
        GROUP BY 1""", ["statuses"])
    assert len(got) == len(exact)
    for day, users in zip(exact.day, exact.users):
        assert abs(got[day] - users) <= 0.05 * users


def test_heavy_hitters_bounds(spark, data_root):
    data = f"{data_root}/sf0.01"
    got = {r.term: r.posts for r in P.approx_term_heavy_hitters(spark, data).collect()}
    exact = {r.term: r.posts for r in P.term_counts(spark, data).collect()}
    n = P.stored_posts(spark, data).count()
    for term, posts in exact.items():
        if posts >= 0.01 * n:
            assert term in got
        if posts < 0.005 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.05 * exact[term]


def test_quantile_ranks_within_one_percent(spark, data_root):
    data = f"{data_root}/sf0.1"
    got = W.weather_quantiles_approx(spark, data).collect()
    obs = (W.wx.daily_observations(spark.read.parquet(f"{data}/weather_rows.parquet"))
           .where(F.col("max_temp").isNotNull()).groupBy("station_id")
           .agg(F.sort_array(F.collect_list("max_temp")).alias("v")).collect())
    values = {r.station_id: r.v for r in obs}
    for r in got:
        v = values[r.station_id]
        n = len(v)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            lo = v.index(est) + 1
            hi = n - v[::-1].index(est)
            assert lo - tol <= exact_rank <= hi + tol


def _kmeans(points, centres, rounds=100):
    assign = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(len(centres)):
            if (assign == k).any():
                centres[k] = points[assign == k].mean(axis=0)
    return centres, np.bincount(assign, minlength=len(centres))


def test_clusters_match_brute_force(spark, data_root):
    data = f"{data_root}/sf0.01"
    stored = P.stored_posts(spark, data).where(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    pdf = stored.select(F.col("fid").cast("decimal(38,0)").alias("n"), "fid", "lat", "lon") \
        .toPandas().sort_values(["n", "fid"])
    points = pdf[["lat", "lon"]].to_numpy(dtype=float)
    centres, counts = _kmeans(points, points[:8].copy())
    got = sorted(P.post_location_clusters(spark, data).collect())
    for row, (cy, cx), n in zip(got, centres, counts):
        assert abs(row.centre_lat - cy) < 1e-6 and abs(row.centre_lon - cx) < 1e-6
        assert row.posts == n
