"""Comparing sources that should hold the same posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows of every id in each source, and how many different texts they have together.

    ``sources`` maps the name of a count column to the source's ``(id, text)``
    rows.  Ids and texts are compared exactly; a null text isn't counted.  The
    sources are stacked and counted by id and text before they are counted by
    id, so an id that one source repeats without end costs one row per text
    and partition, and no source has to be joined to another.
    """
    stacked = reduce(DataFrame.unionByName, (
        rows.select("id", "text", *[F.lit(int(name == other)).alias(other) for other in sources])
        for name, rows in sources.items()))
    by_text = stacked.groupBy("id", "text").agg(*[F.sum(name).alias(name) for name in sources])
    return by_text.groupBy("id").agg(*[F.sum(name).alias(name) for name in sources],
                                     F.count("text").alias("texts"))
