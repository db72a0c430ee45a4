"""Where people post from: trips between grid cells, and unusually busy days of a cell.

Both reports start from ``located_first_posts`` and count people, not posts,
so neither a busy account nor a repeated delivery changes what they say.
Cells are a tenth of a degree wide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomood.functions import geo
from geomood.functions.times import parse_feed_time, utc_date
from geomood.operators.statuses import GEO, first_deliveries, is_geotagged

MICROS_PER_HOUR = 3_600_000_000


def located_first_posts(statuses: DataFrame) -> DataFrame:
    """``(id, user_id, ts, cell_y, cell_x)`` of first deliveries with an author, a time and a place.

    The point (0, 0) is what a feed sends for an unknown place, so it counts as none.
    """
    first = first_deliveries(statuses.select("id", "received_at", "created_at", "user", "geo"))
    lat, lon = geo.first(GEO), geo.second(GEO)
    return (first.where(is_geotagged() & ~((lat == 0) & (lon == 0)) & F.col("user.id").isNotNull())
            .select("id", F.col("user.id").alias("user_id"), parse_feed_time("created_at").alias("ts"),
                    F.floor(lat * 10).cast("int").alias("cell_y"), F.floor(lon * 10).cast("int").alias("cell_x"))
            .where(F.col("ts").isNotNull()))


def movement_flows(posts: DataFrame, max_gap_hours: float = 24.0) -> DataFrame:
    """Trips and travelling authors for every ordered pair of different cells.

    A trip is two consecutive posts of one author, by time and then id, in
    different cells and at most ``max_gap_hours`` apart.  Authors are handled
    one hour at a time, so that a busy account is never sorted in one task:
    each hour also gets the author's last post before it, which is its
    first post's predecessor.
    """
    steps = posts.select("user_id", F.floor(F.unix_micros("ts") / MICROS_PER_HOUR).alias("hour"),
                         F.struct("ts", "id", "cell_y", "cell_x").alias("post"))
    last = steps.groupBy("user_id", "hour").agg(F.max("post").alias("post"))
    next_hour = F.lead("hour").over(Window.partitionBy("user_id").orderBy("hour"))
    carried = last.select("user_id", next_hour.alias("hour"), "post").where(F.col("hour").isNotNull())
    ordered = Window.partitionBy("user_id", "hour").orderBy("post")
    moves = (steps.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
             .withColumn("before", F.lag("post").over(ordered))
             .where(~F.col("carried") & F.col("before").isNotNull()))
    gap = F.unix_micros("post.ts") - F.unix_micros("before.ts")
    moved = (F.col("post.cell_y") != F.col("before.cell_y")) | (F.col("post.cell_x") != F.col("before.cell_x"))
    trips = moves.where(moved & (gap <= int(max_gap_hours * MICROS_PER_HOUR))).select(
        F.col("before.cell_y").alias("from_y"), F.col("before.cell_x").alias("from_x"),
        F.col("post.cell_y").alias("to_y"), F.col("post.cell_x").alias("to_x"), "user_id")
    ends = ["from_y", "from_x", "to_y", "to_x"]
    return (trips.groupBy(*ends, "user_id").agg(F.count(F.lit(1)).alias("trips"))
            .groupBy(*ends).agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("authors")))


def event_days(posts: DataFrame, min_people: int = 3, deviations: float = 3.0) -> DataFrame:
    """Days on which far more people than usual post from a cell.

    ``usual`` is the cell's mean number of people over every day from the
    first to the last day with a post anywhere.  Days without posts count as
    0 and are never materialised: the mean and the standard deviation follow
    from two sums and the length of the calendar.
    """
    people = (posts.select(utc_date("ts").alias("day"), "cell_y", "cell_x", "user_id").distinct()
              .groupBy("day", "cell_y", "cell_x").agg(F.count(F.lit(1)).alias("people")))
    days = people.select(F.datediff(F.max("day"), F.min("day")) + 1).scalar()
    cell = Window.partitionBy("cell_y", "cell_x")
    exact = "decimal(38,0)"
    total, squares = F.sum("people").over(cell), F.sum(F.col("people") * F.col("people")).over(cell)
    counted = people.select("*", days.alias("days"), total.alias("total"), squares.alias("squares"))
    spread = F.col("days").cast("long") * F.col("squares") - (F.col("total") * F.col("total")).cast(exact)
    return (counted.withColumn("usual", F.col("total") / F.col("days"))
            .withColumn("sd", F.sqrt(spread.cast("double")) / F.col("days"))
            .where((F.col("people") >= min_people) & (F.col("people") > F.col("usual") + deviations * F.col("sd")))
            .select("day", "cell_y", "cell_x", "people", "usual"))
