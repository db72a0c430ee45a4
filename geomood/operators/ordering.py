"""Global numbering without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
``with_sequence`` sorts once across all partitions instead, takes each row's
position in its partition, and adds the number of rows in earlier partitions:
one number for each partition, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomood.operators.parallel import cut_lineage

# monotonically_increasing_id() keeps the partition above this bit, the position below it.
POSITION_BITS = 33


def with_sequence(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Add ``name`` = 1..n following ascending ``order`` columns, nulls first.

    Identical rows are sorted as one row with a count, combined map-side, so
    a large group of copies stays small until it has its place.  They may
    take any of their positions.  The sorted rows are materialised once, so
    a lost executor can't change a number.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    placed = cut_lineage(
        copies.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", POSITION_BITS).alias("_part")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    position = F.col("_at").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return (placed.withColumn("_part", part).join(offsets, "_part")
            .select((F.col("_offset") + position + 1).alias(name), *df.columns))
