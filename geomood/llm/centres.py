"""The most linked member of each crowded group of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts in which the rows of a key meet its centre, so that a crowded key is no single task's work.
PARTS = 16


def beside_centres(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Each row with the centre of its key, if that is in another component.

    ``rows`` has key, node, component and short; ``links`` has a and b.  The
    centre of a key is its row with the most links, as struct (node,
    component, short).  Keys without a linked row have none.  A row meets one
    centre a key, so the result never outgrows the rows.
    """
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    centres = (rows.join(linked, "node").groupBy("key")
               .agg(F.max(F.struct("n_links", "node", "component", "short")).alias("centre")))
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return (rows.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int"))
            .join(centres.withColumn("part", parts), ["key", "part"]).drop("part")
            .where(F.col("component") != F.col("centre.component")))
