"""Documents dealt to shards of nearly equal bytes by a histogram sort, with SQL functions only.

Every document has a place in one global order: by a hash of its text, then
of its id.  Copies of a text stay together unless a boundary falls between
them, and even a text that fills many shards can be cut anywhere.  Boundaries
are found by counting: each turn adds up the bytes between candidate keys,
and the next turn looks only between the two candidates around each boundary.
Rows move once, when the boundaries are known.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomood.llm.store import Scratch
from geomood.sources.tables import read_table

ID_BITS = 24
TURN_BITS = 12
ROWS_TOGETHER = 200_000


def document_key() -> Column:
    """The order of documents: 40 bits from the text, 24 from the id."""
    low = (1 << ID_BITS) - 1
    return (F.xxhash64("text").bitwiseAND(F.lit(~low))
            .bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(low))))


def document_size() -> Column:
    """UTF-8 bytes of the text, none for null, and 16 for the row."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")


def boundaries(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The keys at which the shards after the first begin.

    ``sizes`` holds ``key`` and ``size``.  A boundary is settled once a
    candidate lies within ``tolerance`` of a mean shard from its place, or
    when no key lies between its two candidates.  A turn returns at most
    4,096 sums for each boundary still open, whatever the input.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    wanted = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, int] = {}
    shift, open_cells = 64, {0: 0}
    while wanted and total:
        below_shift, shift = shift, max(shift - TURN_BITS, 0)
        rows = sizes
        if below_shift < 64:
            rows = rows.where(F.shiftright("key", below_shift).isin(list(open_cells)))
        sums = rows.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("size")).collect()
        by_parent: dict[int, list] = {}
        for row in sorted(sums):
            by_parent.setdefault(row.cell >> (below_shift - shift) if below_shift < 64 else 0, []).append(row)
        still_open = {}
        for parent, before in open_cells.items():
            cells = by_parent[parent]
            edges = list(accumulate((c.size for c in cells), initial=before))
            for i in [i for i, place in wanted.items() if before <= place < edges[-1]]:
                at = bisect_right(edges, wanted[i]) - 1
                nearer = at if wanted[i] - edges[at] <= edges[at + 1] - wanted[i] else at + 1
                if abs(edges[nearer] - wanted[i]) <= tolerance * total / shards or shift == 0:
                    found[i] = cells[nearer].cell << shift if nearer < len(cells) else (cells[-1].cell + 1) << shift
                    del wanted[i]
                else:
                    still_open[cells[at].cell] = edges[at]
        open_cells = still_open
    return [found[i] for i in sorted(found)]


def _shard_of(key: Column, starts: list[int], first: int = 0) -> Column:
    """Shard of a key, by halving the list of boundaries."""
    if not starts:
        return F.lit(first)
    middle = len(starts) // 2
    return (F.when(key < starts[middle], _shard_of(key, starts[:middle], first))
            .otherwise(_shard_of(key, starts[middle + 1:], first + middle + 1)))


def deal(rows: DataFrame, key: Column, size: Column, shards: int = 40) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to ``rows``, replacing columns of these names.

    Shards hold nearly equal sizes, as close as whole rows allow.  Slots count
    from 0 without gaps.  A shard is numbered in parts of some ``ROWS_TOGETHER``
    rows, each starting after the rows of the parts before it, so no task
    holds a whole shard.  Rows with equal keys stay together.
    """
    scratch = Scratch(rows.sparkSession)
    names = [c for c in rows.columns if c not in ("size", "shard", "slot")]
    keyed = rows.select(F.struct(*names).alias("row"), key.alias("key"), size.alias("size"))
    sizes = scratch.keep(keyed.select("key", "size"))
    starts = boundaries(sizes, shards)
    parts = max(1, -(-sizes.count() // (shards * ROWS_TOGETHER)))
    place = [_shard_of(F.col("key"), starts).alias("shard"),
             F.pmod(F.col("key").bitwiseAND(F.lit((1 << ID_BITS) - 1)), F.lit(parts)).alias("part")]
    counts = sizes.groupBy(*place).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "part").orderBy("key")
    return (keyed.select("*", *place).withColumn("at", F.row_number().over(order)).join(offsets, ["shard", "part"])
            .select("row.*", "size", "shard", (F.col("offset") + F.col("at") - 1).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``docs`` with the ``size``, ``shard`` and ``slot`` of every document.

    A null text counts as empty.  Rows that repeat both id and text stay in
    one shard.  An empty table gives no rows.  Other columns stay as they are.
    """
    return deal(docs, document_key(), document_size(), shards)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, checksum and place of every document in 40 shards of nearly equal bytes."""
    docs = read_table(spark, data_dir, "documents")
    light = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                        document_key().alias("order"), document_size().alias("bytes"))
    return deal(light, F.col("order"), F.col("bytes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
