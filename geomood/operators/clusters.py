"""Spatial clusters of post locations by iterated nearest-centre assignment.

Points are first collapsed to distinct locations with a weight, which keeps
the per-round scan small when many posts share a point.  Each round is one
distributed aggregate returning at most ``k`` rows (sum of coordinates,
weight and the number of points whose assignment changed); only the ``k``
centres live on Spark's driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _assign(centres: list[tuple[float, float]]) -> Column:
    """1-based number of the nearest centre; the lower number on ties."""
    cands = F.array(*[
        F.struct(((F.col("lat") - F.lit(cy)) ** 2 + (F.col("lon") - F.lit(cx)) ** 2).alias("d"),
                 F.lit(i + 1).alias("c"))
        for i, (cy, cx) in enumerate(centres)])
    return F.array_min(cands)["c"]


def location_clusters(stored: DataFrame, k: int = 8, max_rounds: int = 100) -> DataFrame:
    """``(cluster, centre_lat, centre_lon, posts)`` for clusters 1..k.

    Initial centres are the points of the ``k`` posts with the smallest
    numeric feature id; posts at exactly (0, 0) are left out.
    """
    spark = stored.sparkSession
    located = stored.where(~((F.col("lat") == 0) & (F.col("lon") == 0))
                           & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    seeds = (located.select(F.col("fid").try_cast("decimal(38,0)").alias("_n"), "fid", "lat", "lon")
             .orderBy(F.col("_n").asc_nulls_last(), F.col("fid")).limit(k).collect())
    centres = [(r["lat"], r["lon"]) for r in seeds]
    points = (located.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        previous = None
        stats: dict[int, tuple[float, float, int]] = {}
        for _ in range(max_rounds):
            now = _assign(centres)
            before = _assign(previous) if previous else F.lit(-1)
            rows = (points.select(now.alias("c"), before.alias("p"), "lat", "lon", "w")
                    .groupBy("c")
                    .agg(F.sum(F.col("lat") * F.col("w")).alias("sy"),
                         F.sum(F.col("lon") * F.col("w")).alias("sx"),
                         F.sum("w").alias("n"),
                         F.sum(F.when(F.col("c") != F.col("p"), F.col("w")).otherwise(0)).alias("moved"))
                    .collect())
            stats = {r["c"]: (r["sy"], r["sx"], r["n"]) for r in rows}
            moved = sum(r["moved"] for r in rows)
            if previous is not None and moved == 0:
                break
            previous = centres
            centres = [(stats[i + 1][0] / stats[i + 1][2], stats[i + 1][1] / stats[i + 1][2])
                       if (i + 1) in stats else centres[i] for i in range(len(centres))]
    finally:
        points.unpersist()
    out = [(i + 1, float(cy), float(cx), int(stats.get(i + 1, (0, 0, 0))[2]))
           for i, (cy, cx) in enumerate(centres)]
    return spark.createDataFrame(out, "cluster int, centre_lat double, centre_lon double, posts long")
