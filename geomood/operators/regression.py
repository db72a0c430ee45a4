"""Least squares with two predictors from one aggregate of moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Predictors whose squared correlation is this close to 1 don't tell two effects apart.
COLLINEAR = 1e-10


def least_squares(rows: DataFrame, target: str, first: str, second: str) -> DataFrame:
    """``target = a + b * first + c * second`` over all rows, as (term, coefficient, std_error, posts).

    Everything follows from the means, variances and covariances, which Spark
    merges across partitions in one pass and without cancellation, so the
    rows are neither kept nor collected.  Three rows, or none with fewer than
    four input rows or when several solutions fit equally well.  Rows with a
    null or non-finite value must be left out before.
    """
    y, u, v = (F.col(c) for c in (target, first, second))
    moments = rows.agg(
        F.count(F.lit(1)).alias("n"), ((F.min(u) < F.max(u)) & (F.min(v) < F.max(v))).alias("varied"),
        F.avg(y).alias("my"), F.avg(u).alias("mu"), F.avg(v).alias("mv"),
        F.var_pop(y).alias("yy"), F.var_pop(u).alias("uu"), F.var_pop(v).alias("vv"),
        F.covar_pop(u, v).alias("uv"), F.covar_pop(u, y).alias("uy"), F.covar_pop(v, y).alias("vy"))
    solved = (moments.withColumn("det", F.expr("uu * vv - uv * uv"))
              .where((F.col("n") >= 4) & F.col("varied")
                     & (F.col("det") > COLLINEAR * F.col("uu") * F.col("vv")))
              .withColumn("b", F.expr("(vv * uy - uv * vy) / det"))
              .withColumn("c", F.expr("(uu * vy - uv * uy) / det"))
              .withColumn("a", F.expr("my - b * mu - c * mv"))
              .withColumn("noise", F.expr("greatest(0D, yy - b * uy - c * vy) / (n - 3)")))
    terms = F.array(
        _term("intercept", "a", "noise * (1 + (mu * mu * vv - 2 * mu * mv * uv + mv * mv * uu) / det)"),
        _term(first, "b", "noise * vv / det"),
        _term(second, "c", "noise * uu / det"))
    return solved.select("n", F.explode(terms).alias("t")).select(
        "t.term", "t.coefficient", "t.std_error", F.col("n").alias("posts"))


def _term(name: str, coefficient: str, variance: str) -> F.Column:
    return F.struct(F.lit(name).alias("term"), F.expr(coefficient).alias("coefficient"),
                    F.sqrt(F.expr(variance)).alias("std_error"))
