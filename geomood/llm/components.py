"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomood.llm.store import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Component of every linked node: node, component (its smallest node).

    ``links`` has columns a and b of one type, in any order and with any
    repeats.  Nodes without a link to another node are absent.

    A distributed union-find: in each round every node points to the
    neighbour that comes first in a fresh random order, if any comes before
    itself; pointers are followed once more, and links are rewritten between
    the nodes pointed to.  Chains, stars and cliques all shrink by a
    constant factor a round, and no node's links are ever gathered.
    """
    links = scratch.keep(links.where("a <> b").select("a", "b").distinct())
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        order = F.xxhash64(F.lit(len(rounds)), "b")
        both = links.union(links.select("b", "a"))
        first = (both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order.alias("at"), "b")).alias("first"))
                 .withColumn("up", F.when(F.col("first.at") < F.xxhash64(F.lit(len(rounds)), "node"),
                                          F.col("first.b")).otherwise(F.col("node")))
                 .select("node", "up"))
        first = scratch.keep(first)
        above = first.select(F.col("node").alias("up"), F.col("up").alias("top"))
        pointer = scratch.keep(first.join(above, "up").select("node", F.col("top").alias("up")))
        moved = (links.join(pointer.toDF("a", "x"), "a").join(pointer.toDF("b", "y"), "b")
                 .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        rest = scratch.keep(moved)
        scratch.drop(links, first)
        links = rest
        rounds.append(pointer)
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    roots = rounds[-1]
    for pointer in reversed(rounds[:-1]):
        later = roots.select(F.col("node").alias("up"), F.col("up").alias("root"))
        roots = (pointer.join(later, "up", "left")
                 .select("node", F.coalesce("root", "up").alias("up")))
    roots = scratch.keep(roots)
    names = roots.groupBy("up").agg(F.min("node").alias("component"))
    found = scratch.keep(roots.join(names, "up").select("node", "component"))
    scratch.drop(links, roots, *rounds)
    return found


def merged_components(groups: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``groups``, a result of ``connected_components``, after further ``links``; only the groups they touch are joined anew."""
    if links.isEmpty():
        return groups
    a, b = (groups.toDF(name, f"{name}_group") for name in ("a", "b"))
    between = links.select("a", "b").join(a, "a", "left").join(b, "b", "left").select(
        F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b"))
    joined = connected_components(between, scratch)
    moved = groups.join(joined.toDF("component", "later"), "component", "left").select(
        "node", F.coalesce("later", "component").alias("component"))
    return scratch.keep(moved.union(joined.join(groups.select("node"), "node", "left_anti").select("node", "component")))
