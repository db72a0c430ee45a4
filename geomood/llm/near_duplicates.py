"""Groups of near-duplicate documents from a MinHash forest.

A document is its set of five-word shingles; two documents are linked when
their sets have a Jaccard similarity of 0.75 or more.

1. Documents with equal sets become one class, so copies cost one row.
2. A forest of sorted orders proposes links.  In every order the classes are
   sorted by a sequence of MinHash values; neighbours share the longest
   prefixes, however crowded that region of the order is.  Neighbours whose
   short signatures already look similar become candidates.
3. The best candidates of each class are confirmed on full shingle sets and
   joined to components.  A second pass over the classes involved proposes
   neighbours that are still in different components.  As one link joins two
   components, a class confirms only its best candidates in each other one, so
   large groups cost few comparisons and keep their stragglers.
4. In a crowded region a class doesn't meet all others that way.  Such regions
   are sorted anew, and all their classes are compared with the most linked
   one, as filled-in copies of a form may resemble only the form.  This goes
   on until it confirms no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geomood.llm.centres import beside_centres
from geomood.llm.components import connected_components, merged_components
from geomood.llm.store import Scratch, ship_code
from geomood.llm.words import numbered, spread
from geomood.sources.tables import read_table

SHINGLE = 5
ORDERS = 16
DEPTH = 8
SHORTEST_PREFIX = 2
LOOK_BACK = 32
LIKELY = 0.57
#: The same for sketches, which tell similarities apart to about 0.025.
SKETCH_LIKELY = 0.65
SKETCH_BITS = 9
EVEN_BITS = np.uint64(0x5555555555555555)
FIRST_LINKS = 3
#: Candidates that a class confirms in each other component a turn.
LINKS_BETWEEN = 8
PAIR = ["a", "b", "alike", "a_component", "b_component"]
#: Ids sent to every task, 8 bytes each, to read only their texts; more are joined by a shuffle.
MOST_SENT = 4_000_000
SIZE = ORDERS * DEPTH
EQUAL_PAIRS = np.array([sum(x >> shift & 3 == 0 for shift in (0, 2, 4, 6)) for x in range(256)])
MULTIPLIERS = spread(np.arange(1, SIZE + 1, dtype=np.uint64)) | np.uint64(1)
POWERS = spread(np.arange(1000, 1000 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower
    case.  A text of one to four words is one shingle; without words there
    is none.
    """
    words = numbered((text or b"").lower().split())
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for at in range(width):
        total += words[at:at + count] * POWERS[at]
    return np.unique(spread(total))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of 128 hash functions, 32 bits each."""
    low = np.full(SIZE, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        np.minimum(low, (found[start:start + 4096, None] * MULTIPLIERS).min(0), out=low)
    return (spread(low) >> np.uint64(32)).astype(">u4")


def sketch(found: np.ndarray) -> bytes:
    """The smallest shingle hash in each of 512 equal ranges, as 1, 2 or 3 in two bits; 0 where there is none."""
    ranges = (found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    codes = np.zeros(1 << SKETCH_BITS, np.uint8)
    codes[ranges[first]] = found[first] % np.uint64(3) + np.uint64(1)
    return (codes[::4] << 6 | codes[1::4] << 4 | codes[2::4] << 2 | codes[3::4]).tobytes()


def sketched_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches, row by row; a third of unequal values look equal."""
    one, other = one.view(np.uint64), other.view(np.uint64)
    filled, other_filled = (one | one >> np.uint64(1)) & EVEN_BITS, (other | other >> np.uint64(1)) & EVEN_BITS
    differ = one ^ other
    both = filled & other_filled
    equal = both & ~(differ | differ >> np.uint64(1))
    n_both, n_any, n_equal = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (both, filled | other_filled, equal))
    return (3 * n_equal - n_both) / 2 / np.maximum(n_any, 1)


def short_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from two bits of every MinHash value; a quarter of unequal values look equal."""
    return (EQUAL_PAIRS[one ^ other].sum(1) / SIZE - 1 / 4) * 4 / 3


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures, sketches = [], [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py())
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            signatures.append(signature(found).tobytes())
            sketches.append(sketch(found))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(signatures, pa.binary()), pa.array(sketches, pa.binary())],
            names=["node", "version", "n_shingles", "digest", "signature", "sketch"])


def _forest(turn: int, sketched: bool):
    """Each class once per order: its sort key there, and two bits of every MinHash value or its sketch.

    With every turn, other values follow the prefix that makes a region.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.num_rows
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(count, SIZE)
            bits = (values & 3).astype(np.uint8)
            short = bits[:, ::4] << 6 | bits[:, 1::4] << 4 | bits[:, 2::4] << 2 | bits[:, 3::4]
            texts = batch.column(3) if sketched else pa.array([row.tobytes() for row in short], pa.binary())
            for order in range(ORDERS):
                used = np.arange(order * DEPTH, (order + 1) * DEPTH)
                used[SHORTEST_PREFIX:] = (used[SHORTEST_PREFIX:] + turn * DEPTH) % SIZE
                keys = np.ascontiguousarray(values[:, used])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(count, order, np.int32)), pa.array([row.tobytes() for row in keys], pa.binary()),
                     batch.column(0), batch.column(2), texts],
                    names=["place", "key", "node", "component", "short"])
    return run


def _neighbours(nearest_only: bool):
    """Candidate pairs of one sorted run of an order.

    Every row is compared with up to 32 rows before it that share at least
    two values of its key and are not in its component.  With
    ``nearest_only`` just the closest likely neighbour is kept, and a row
    with more such rows before it but no likely one is paired with itself.
    Otherwise the rows hold sketches.
    """
    similarity, limit = (short_similarity, LIKELY) if nearest_only else (sketched_similarity, SKETCH_LIKELY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            known = held.num_rows if held else 0
            rows = pa.Table.from_batches([*(held.to_batches() if held else []), batch]).combine_chunks()
            held = rows.slice(max(0, rows.num_rows - LOOK_BACK))
            count = rows.num_rows
            places = rows["place"].to_numpy().astype(np.uint64)
            keys = np.frombuffer(b"".join(rows["key"].to_pylist()), ">u4").reshape(count, DEPTH)
            region = keys[:, 0].astype(np.uint64) << np.uint64(32) | keys[:, 1]
            region = spread(region) + places
            node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
            short = np.frombuffer(b"".join(rows["short"].to_pylist()), np.uint8).reshape(count, -1)
            done = np.zeros(count, bool)
            for back in range(1, min(LOOK_BACK, count - 1) + 1):
                at = np.flatnonzero((region[back:] == region[:-back]) & (component[back:] != component[:-back])) + back
                at = at[(at >= known) & ~done[at]]
                if not len(at):
                    continue
                alike = similarity(short[at], short[at - back])
                likely = alike >= limit
                at, alike = at[likely], alike[likely]
                if nearest_only:
                    done[at] = True
                swap = node[at] > node[at - back]
                a, b = np.where(swap, at - back, at), np.where(swap, at, at - back)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in (node[a], node[b], alike, component[a], component[b])], names=PAIR)
            if nearest_only and count > LOOK_BACK:
                at = np.flatnonzero(region[LOOK_BACK:] == region[:-LOOK_BACK]) + LOOK_BACK
                at = at[(at >= known) & ~done[at]]
                own, group = pa.array(node[at]), pa.array(component[at])
                yield pa.RecordBatch.from_arrays([own, own, pa.array(np.zeros(len(at))), group, group], names=PAIR)
    return run


def _region() -> Column:
    """Rows of one order that share the shortest prefix."""
    return F.xxhash64("place", F.substring("key", 1, 4 * SHORTEST_PREFIX))


def forest(classes: DataFrame, turn: int = 0, sketched: bool = True) -> DataFrame:
    """All orders of ``classes`` (node, signature, component, sketch)."""
    return (classes.select("node", "signature", "component", "sketch")
            .mapInArrow(_forest(turn, sketched), "place int, key binary, node long, component long, short binary"))


def candidate_pairs(rows: DataFrame, nearest_only: bool) -> DataFrame:
    """Distinct likely pairs from all orders in ``rows``, a result of ``forest``."""
    ordered = rows.repartitionByRange("place", "key", "node").sortWithinPartitions("place", "key", "node")
    pairs = ordered.mapInArrow(_neighbours(nearest_only), "a long, b long, alike double, a_component long, b_component long")
    return pairs.groupBy("a", "b", "a_component", "b_component").agg(F.max("alike").alias("alike"))


def best_between(pairs: DataFrame) -> DataFrame:
    """The most alike of the ``pairs`` that each class has with each other component.

    The most alike pair of two components always stays.
    """
    for own, other, component in (("a", "b", "b_component"), ("b", "a", "a_component")):
        best = Window.partitionBy(own, component).orderBy(F.desc("alike"), other)
        pairs = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= LINKS_BETWEEN).drop("rank")
    return pairs


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(at).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                      for at in (2, 3))
        likely = pa.array(sketched_similarity(one, other) >= SKETCH_LIKELY)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(likely), batch.column(1).filter(likely)], names=["a", "b"])


def central_pairs(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Likely pairs of each class and the class of its region that has the most ``links``."""
    near = beside_centres(rows.select(_region().alias("key"), "node", "component", "short"), links)
    return near.select(F.col("node").alias("a"), F.col("centre.node").alias("b"), "short",
                       F.col("centre.short").alias("other")).mapInArrow(_likely, "a long, b long")


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep, last, left = [], None, None
        for a, one, other in zip(batch.column(0), batch.column(2), batch.column(3), strict=True):
            if a != last:
                last, left = a, shingles(one.as_py())
            right = shingles(other.as_py())
            shared = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * shared >= 75 * (len(left) + len(right) - shared))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep))], names=["a", "b"])


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity; ``texts`` has node and text."""
    return (pairs.select("a", "b").join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b")
            .select("a", "b", "one", "other").mapInArrow(_confirmed, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id, kept, n_copies.

    ``component_id`` is the smallest doc_id reachable over links, ``kept``
    marks that document, and ``n_copies`` counts documents with an equal
    shingle set.  Documents with a null, empty or blank text have no
    shingles and form a group each.  Repeated rows of one doc_id count as
    one document, with one of their texts chosen by its hash; rows with a
    null doc_id are left out.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_code(spark)
    scratch = Scratch(spark)
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))
    read = texts.select("node", "text", F.xxhash64("text").alias("version"))
    signed = scratch.keep(read.mapInArrow(
        _signatures, "node long, version long, n_shingles long, digest binary, signature binary, sketch binary"))
    members = scratch.keep(signed.groupBy("node").agg(F.min(F.struct("version", "digest", "n_shingles")).alias("set"))
                           .select("node", "set.digest", "set.n_shingles"))
    classes = (members.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("node").alias("node"), F.count("*").alias("n_copies")))
    signatures = signed.select("node", "digest", "signature", "sketch")
    classes = scratch.keep(classes.join(signatures, ["node", "digest"]).dropDuplicates(["node", "digest"])
                           .withColumn("component", F.col("node")))
    scratch.drop(signed)

    pairs = scratch.keep(candidate_pairs(forest(classes, sketched=False), nearest_only=True).select("a", "b", "alike"))
    each = pairs.union(pairs.select("b", "a", "alike")).toDF("node", "other", "alike")
    involved = scratch.keep(classes.join(each.select("node").distinct(), "node"))
    each = each.where("node <> other")
    names = involved.select("node")
    names = F.broadcast(names) if involved.count() <= MOST_SENT else names
    bodies = scratch.keep(texts.join(names, "node")
                          .groupBy("node").agg(F.min_by("text", F.xxhash64("text")).alias("text")))
    best = Window.partitionBy("node").orderBy(F.desc("alike"), "other")
    first = (each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= FIRST_LINKS)
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())

    def grouped(groups: DataFrame) -> DataFrame:
        return (involved.drop("component").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))

    first = scratch.keep(confirm(first, bodies))
    groups = connected_components(first, scratch)
    crowded = scratch.keep(forest(involved).groupBy(_region().alias("region")).count()
                           .where(F.col("count") > LOOK_BACK + 1).select("region"))

    def in_crowds(groups: DataFrame, turn: int) -> DataFrame:
        """Rows of crowded regions, stored since finding centres and sorting read them twice."""
        rows = forest(grouped(groups), turn).withColumn("region", _region())
        return scratch.keep(rows.join(crowded, "region", "left_semi").drop("region"))

    final, links, turn = groups, first, 0
    while turn == 0 or not links.isEmpty():
        crowds = in_crowds(final, turn)
        central = scratch.keep(confirm(central_pairs(crowds, links).distinct(), bodies))
        scratch.drop(crowds)
        final = merged_components(final, central, scratch)
        rows = in_crowds(final, turn) if turn else forest(grouped(final))
        near = scratch.keep(confirm(best_between(candidate_pairs(rows, nearest_only=False)), bodies))
        scratch.drop(rows)
        final = merged_components(final, near, scratch)
        links, turn = central.union(near), turn + 1
    scratch.drop(pairs, involved, bodies, first, crowded)

    by_class = (classes.drop("component").join(final, "node", "left")
                .select("digest", "n_copies", F.coalesce("component", "node").alias("component_id")))
    result = (members.join(by_class, "digest", "left")
              .select(F.col("node").alias("doc_id"), "n_shingles",
                      F.coalesce("component_id", "node").alias("component_id"),
                      F.coalesce("n_copies", F.lit(1)).alias("n_copies")))
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"),
                         "n_copies")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id; columns unchanged.

    Rows with a null doc_id can't be compared and stay.
    """
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_document"))
    return docs.join(dropped, docs["doc_id"] == dropped["_document"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the one to keep of each group is marked."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
