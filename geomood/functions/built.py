"""Build large column expressions once per Spark context.

Building an expression from Python costs a JVM round trip per node.  The
annotation and validation expressions hold thousands of nodes, so
functions that return them for fixed column names are wrapped with
``once_per_context``; the result is reused by every query of the same
Spark context (expression trees are immutable, so sharing is safe).
"""

from __future__ import annotations

from functools import lru_cache, wraps

from pyspark import SparkContext


def once_per_context(fn):
    cached = lru_cache(maxsize=None)(lambda sc, *args: fn(*args))

    @wraps(fn)
    def wrapper(*args):
        return cached(SparkContext._active_spark_context, *args)

    return wrapper
