"""Approximate nearest neighbours over a graph built by NN-descent.

Vectors are first sorted by their nearest pivots, and exact neighbours
within short runs of that order give every vector a first list.  NN-descent
then compares the neighbours of each vector with one another, as neighbours
of neighbours are likely neighbours, until few lists change.  A query walks
the finished graph: it repeatedly looks at the neighbours of the closest
vectors found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geomood.llm.store import Scratch, ship_code
from geomood.sources.tables import read_table

LINKS = 20
PIVOTS = 512
RUN = 1024
STARTS = 2
MOST_ROUNDS = 6
SETTLED = 0.02
POOL = 200
#: Vectors a query looks around in its first hop; each later hop doubles it, up to the whole pool.
FRONT = 20
MOST_HOPS = 30


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between all rows of two small blocks."""
    squares = (one ** 2).sum(1)[:, None] + (other ** 2).sum(1) - 2 * one @ other.T
    return np.maximum(squares, 0)


def _link_batch(node: np.ndarray, other: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(other, pa.int64()),
                                       pa.array(distance, pa.float64())], names=["node", "other", "distance"])


LINK = "node long, other long, distance double"


def shortest(links: DataFrame, count: int = LINKS) -> DataFrame:
    """The nearest ``count`` links of each node, as an array of (distance, other)."""
    order = Window.partitionBy("node").orderBy("distance", "other")
    near = links.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return near.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("distance", "other"))).alias("links"))


def first_links(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Exact neighbours within runs of vectors that are near the same pivot."""
    width = pivots.shape[1]

    def place(batches):
        for batch in batches:
            found = distances(matrix(batch.column(1), width), pivots)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.argmin(1), pa.int64()), pa.array(found.min(1)), batch.column(0), batch.column(1)],
                names=["pivot", "far", "node", "vector"])

    def join(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, RUN):
                begin = max(0, min(start, batch.num_rows - RUN))
                part = batch.slice(begin, RUN)
                node, rows = part.column(0).to_numpy(), matrix(part.column(1), width)
                found = distances(rows, rows)
                np.fill_diagonal(found, np.inf)
                count = min(LINKS, len(node) - 1)
                if count > 0:
                    near = np.argpartition(found, count - 1, axis=1)[:, :count]
                    yield _link_batch(np.repeat(node, count), node[near].ravel(), np.take_along_axis(found, near, 1).ravel())

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.select("node", "vector").mapInArrow(place, f"pivot long, far double, node long, vector {kind}")
    ordered = placed.repartitionByRange("pivot", "far", "node").sortWithinPartitions("pivot", "far", "node")
    return ordered.select("node", "vector").mapInArrow(join, LINK)


def both_ways(graph: DataFrame) -> DataFrame:
    """Links of each node and the nearest links that lead to it: node, other."""
    out = graph.select("node", F.inline("links")).select("node", "other", "distance")
    back = shortest(out.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance"))
    return out.select("node", "other").union(back.select("node", F.inline("links")).select("node", "other")).distinct()


def descend(vectors: DataFrame, graph: DataFrame, width: int) -> DataFrame:
    """Closer links found among the neighbours of each node, in both directions."""
    both = both_ways(graph)
    known = vectors.join(graph, "node").select(
        F.col("node").alias("other"), "vector", F.element_at("links", -1)["distance"].alias("far"),
        (F.size("links") < LINKS).alias("open"))
    around = both.join(known, "other").groupBy("node").agg(F.collect_list(F.struct("other", "vector", "far", "open")).alias("near"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column(0)
            ends = near.offsets.to_numpy() - near.offsets[0].as_py()
            fields = near.flatten()
            other = fields.field("other").to_numpy()
            far = np.where(fields.field("open").to_numpy(zero_copy_only=False), np.inf, fields.field("far").to_numpy())
            rows = matrix(fields.field("vector"), width)
            parts = []
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                found = distances(rows[a:b], rows[a:b])
                np.fill_diagonal(found, np.inf)
                x, y = np.nonzero(found < far[a:b, None] * (1 - 1e-9))
                parts.append((other[a + x], other[a + y], found[x, y]))
            if parts:
                yield _link_batch(*(np.concatenate(x) for x in zip(*parts, strict=True)))

    return around.select("near").mapInArrow(compare, LINK).groupBy("node", "other").agg(F.min("distance").alias("distance"))


def neighbour_graph(vectors: DataFrame, pivots: np.ndarray, scratch: Scratch) -> DataFrame:
    """The nearest links of every node: node, links.  ``vectors`` has distinct vectors."""
    width, half = pivots.shape[1], max(1, len(pivots) // STARTS)
    starts = [first_links(vectors, pivots[at:at + half]) for at in range(0, half * STARTS, half) if at < len(pivots)]
    links = starts[0]
    for start in starts[1:]:
        links = links.union(start)
    flat = links.groupBy("node", "other").agg(F.min("distance").alias("distance"))
    graph, count = scratch.keep(shortest(flat)), vectors.count()
    for _ in range(MOST_ROUNDS):
        found = scratch.keep(descend(vectors, graph, width))
        old = graph.select("node", F.inline("links")).select("node", "other", "distance")
        merged = old.union(found).groupBy("node", "other").agg(F.min("distance").alias("distance"))
        better = scratch.keep(shortest(merged))
        changed = better.join(graph.withColumnRenamed("links", "old"), "node").agg(
            F.sum(F.size(F.array_except(F.transform("links", lambda x: x["other"]),
                                        F.transform("old", lambda x: x["other"]))))).first()[0] or 0
        scratch.drop(found, graph)
        graph = better
        if changed <= SETTLED * LINKS * count:
            break
    return graph


def search(queries: DataFrame, vectors: DataFrame, graph: DataFrame, pivots: DataFrame, scratch: Scratch) -> DataFrame:
    """Greedy graph search: query, found (array of squared distance and node, nearest first).

    ``queries`` has query, vector and start, a node to begin from or null.
    All queries also begin from the nearest pivots.  A search ends when the
    best vectors found have all been looked at.
    """
    entries = pivots.select("node", "vector").collect()
    names = np.array([row["node"] for row in entries], np.int64)
    points = np.array([row["vector"] for row in entries], np.float64)
    width = points.shape[1]
    kind = vectors.schema["vector"].dataType.simpleString()
    pool = "distance double, node long, seen boolean"
    pool_type = pa.list_(pa.struct([("distance", pa.float64()), ("node", pa.int64()), ("seen", pa.bool_())]))

    def advance(front: int):
        def run(batches):
            for batch in batches:
                query = matrix(batch.column(1), width)
                result = []
                for at in range(batch.num_rows):
                    held = batch.column(2)[at].as_py()
                    near = batch.column(3)[at]
                    if held is None:
                        found = ((points - query[at]) ** 2).sum(1)
                        best = np.argsort(found, kind="stable")[:POOL]
                        held = [{"distance": float(found[i]), "node": int(names[i]), "seen": False} for i in best]
                    else:
                        for x in [x for x in held if not x["seen"]][:front]:
                            x["seen"] = True
                    if near.is_valid and len(near):
                        other = near.values.field("node").to_numpy()
                        rows = matrix(near.values.field("vector"), width)
                        known = {x["node"] for x in held}
                        found = dict(zip(other.tolist(), ((rows - query[at]) ** 2).sum(1).tolist(), strict=True))
                        held += [{"distance": d, "node": n, "seen": False} for n, d in found.items() if n not in known]
                    result.append(sorted(held, key=lambda x: (x["distance"], x["node"]))[:POOL])
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(result, pool_type)],
                                                 names=["query", "vector", "pool"])
        return run

    both = scratch.keep(both_ways(graph))

    def step(state: DataFrame, near: DataFrame, front: int = 0) -> DataFrame:
        joined = state.join(near, "query", "left").select("query", "vector", "pool", "near")
        return scratch.keep(joined.mapInArrow(advance(front), f"query long, vector {kind}, pool array<struct<{pool}>>"))

    near_by = F.collect_list(F.struct("node", "vector")).alias("near")
    own = queries.select("query", F.col("start").alias("node")).join(vectors, "node").groupBy("query").agg(near_by)
    state = step(queries.select("query", "vector", F.lit(None).cast(f"array<struct<{pool}>>").alias("pool")), own)
    for hop in range(MOST_HOPS):
        size = min(POOL, FRONT << hop)
        front = state.select("query", F.explode(F.slice(F.filter("pool", lambda x: ~x["seen"]), 1, size)).alias("x"))
        front = front.select("query", F.col("x.node").alias("node"))
        if front.isEmpty():
            break
        reached = (front.join(both, "node").select("query", F.col("other").alias("node")).distinct()
                   .join(vectors, "node").groupBy("query").agg(near_by))
        later = step(state, reached, size)
        scratch.drop(state)
        state = later
    return state.select("query", F.transform("pool", lambda x: F.struct(x["distance"], x["node"])).alias("found"))


def nearest_neighbours(rows: DataFrame, is_query, count: int = 10) -> DataFrame:
    """Nearest rows of every query row: query_id, rank, vec_id, score (Euclidean distance).

    ``rows`` has vec_id and embedding; ``is_query`` is a condition on them.
    All rows but the query itself are candidates, and ties go to the smaller
    vec_id.  Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do those whose length isn't the most frequent
    one (the smaller on ties); rows with a null vec_id are left out.  Equal
    vectors are one node of the graph, so large groups of them cost one.
    Repeated rows of one vec_id count once.  Up to 512 pivots reach the
    driver.
    """
    spark = rows.sparkSession
    ship_code(spark)
    scratch = Scratch(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    widths = valid.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    valid = valid.where(F.size("embedding") == (widths.width if widths else 0))
    valid = valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("asked"))
    vectors = scratch.keep(valid.groupBy("vector").agg(F.min("vec_id").alias("node")))
    members = scratch.keep(valid.join(vectors, "vector").select("vec_id", "node", "asked").distinct())
    pivots = vectors.orderBy(F.xxhash64("node"), "node").limit(PIVOTS)
    points = np.array([row["vector"] for row in pivots.collect()], np.float64)
    empty = "query_id long, rank int, vec_id long, score double"
    if not len(points):
        return spark.createDataFrame([], empty)
    graph = neighbour_graph(vectors, points, scratch)
    asked = members.where("asked").select("node").distinct()
    queries = vectors.join(asked, "node").select(F.col("node").alias("query"), "vector", F.col("node").alias("start"))
    found = search(queries, vectors, graph, pivots, scratch).select("query", F.inline("found")).toDF("query", "square", "node")
    low = Window.partitionBy("node").orderBy("vec_id")
    copies = members.withColumn("n", F.row_number().over(low)).where(F.col("n") <= count + 1).select("node", "vec_id")
    order = Window.partitionBy("query").orderBy("square", "vec_id")
    near = (found.join(copies, "node").withColumn("n", F.row_number().over(order)).where(F.col("n") <= count + 1)
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("square", "vec_id"))).alias("near")))
    each = members.where("asked").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return each.join(near, "query").select("query_id", F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", F.sqrt("x.square").alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
