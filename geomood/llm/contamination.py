"""Benchmark passages inside training documents, found in spite of substituted words.

A mask is a fixed pattern over 13 neighbouring words that ignores some of
them.  The masks below ignore every choice of two of the four positions
modulo 4, so two substituted words anywhere leave at least one mask whole.
Documents and benchmark items are hashed under every mask and equal hashes
are joined.  Each hit says how a text and an item may line up, and the words
around it are compared.  A bitmap of fixed size drops most document hashes
that no item has before the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomood.llm.store import Scratch, ship_code
from geomood.llm.words import numbered, spread
from geomood.sources.tables import read_table

SPAN = 13
MAX_SUBSTITUTED = 2
SHORTEST_ITEM = 6
MASKS = 6
TEXT_BLOCK = 1_000_000
FILTER_BITS = 22
FACTORS = spread(np.arange(1, 64, dtype=np.uint64)) | np.uint64(1)
MARKS = bytes.maketrans(
    b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\x00""", b" " * 33)


def word_sequence(text: str) -> np.ndarray:
    """Numbers of a text's words in lower case, with ASCII punctuation as white space."""
    return numbered(text.lower().encode("utf-8", "replace").translate(MARKS).split())


def seeds(words: np.ndarray, sizes: list[int]) -> list[tuple[int, np.ndarray]]:
    """Hashes at every position: under each mask, then of the whole runs of given sizes.

    A hash is a sum of products, so the masks share the sums of their
    positions modulo 4.
    """
    found = []
    count = len(words) - SPAN + 1
    if count > 0:
        parts = [np.zeros(count, np.uint64) for _ in range(4)]
        for at in range(SPAN):
            parts[at % 4] += words[at:at + count] * FACTORS[at]
        for kind, (a, b) in enumerate(combinations(range(4), 2)):
            found.append((kind, parts[a] + parts[b] + FACTORS[SPAN + kind]))
    for size in sizes:
        if (count := len(words) - size + 1) > 0:
            total = np.full(count, FACTORS[-size], np.uint64)
            for at in range(size):
                total += words[at:at + count] * FACTORS[at]
            found.append((MASKS + size, total))
    return found


def _item_seeds(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of items with their start and the item's number of words."""
    def run(batches):
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = word_sequence(text)
                whole = [len(words)] if shortest <= len(words) < SPAN else []
                for _, found in seeds(words, whole):
                    size = len(found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(np.full(size, key, np.int64)),
                         pa.array(np.arange(size, dtype=np.int32)), pa.array(np.full(size, len(words), np.int32))],
                        names=["hash", "passage_key", "start", "n_words"])
    return run


def _text_seeds(bitmap: np.ndarray, sizes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of texts that an item may have, with their place; the texts of a block are hashed as one sequence."""
    def rows(keys: list[int], texts: list[str]) -> Iterator[pa.RecordBatch]:
        sequences = [word_sequence(text) for text in texts]
        borders = np.cumsum([0, *map(len, sequences)])
        for _, found in seeds(np.concatenate(sequences), sizes):
            places = found >> np.uint64(64 - FILTER_BITS)
            hits = np.flatnonzero(bitmap[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1))
            text = np.searchsorted(borders, hits, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.int64)[text]), pa.array(found[hits].view(np.int64)),
                 pa.array((hits - borders[text]).astype(np.int32))], names=["text_key", "hash", "place"])

    def run(batches):
        keys, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > TEXT_BLOCK:
                    yield from rows(keys, texts)
                    keys, texts, size = [], [], 0
        if texts:
            yield from rows(keys, texts)
    return run


def alignments(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, shortest: int) -> DataFrame:
    """How texts and items may line up: text_key, lined_up (array of item_id, passage, shift).

    Texts are named by a hash, so that copies are looked up once.
    """
    items = (benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("passage")).distinct())
    passages = items.select(F.xxhash64("passage").alias("passage_key"), "passage").distinct()
    hashes = scratch.keep(passages.mapInArrow(
        _item_seeds(shortest), "hash long, passage_key long, start int, n_words int"))
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bits = (hashes.groupBy(F.shiftright(place, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")))
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for row in bits.collect():
        bitmap[row.word] = row.bits
    sizes = [row.n_words for row in hashes.where(F.col("n_words") < SPAN).select("n_words").distinct().collect()]
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("text_key"), "text")
    found = texts.mapInArrow(_text_seeds(bitmap.view(np.uint64), sizes), "text_key long, hash long, place int")
    lined_up = (found.join(hashes, "hash")
                .select("text_key", "passage_key", (F.col("place") - F.col("start")).alias("shift")).distinct()
                .join(items.withColumn("passage_key", F.xxhash64("passage")), "passage_key"))
    return scratch.keep(lined_up.groupBy("text_key").agg(
        F.collect_list(F.struct("item_id", "passage", "shift")).alias("lined_up")))


def shared_runs(words: np.ndarray, passage: np.ndarray, shift: int) -> list[tuple[int, int, int, int]]:
    """Every run of an alignment where any 13 neighbours differ in two words at most.

    A run is its first word in the text and in the passage, its words and
    how many of them differ.  A passage under 13 words must occur whole.
    """
    first, last = max(0, -shift), min(len(passage), len(words) - shift)
    size = min(SPAN, len(passage))
    if last - first < size:
        return []
    differs = words[first + shift:last + shift] != passage[first:last]
    sums = np.concatenate([[0], np.cumsum(differs)])
    good = sums[size:] - sums[:-size] <= (MAX_SUBSTITUTED if len(passage) >= SPAN else 0)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], good.astype(np.int8), [0]])))
    return [(int(first + shift + begin), int(first + begin), int(end + size - 1 - begin),
             int(sums[end + size - 1] - sums[begin])) for begin, end in zip(edges[::2], edges[1::2])]


OVERLAP = ["item_id", "doc_start", "item_start", "n_words", "n_substituted"]


def _overlaps(texts: pa.Array, lined_up: pa.Array) -> pa.Array:
    found = []
    for text, lines in zip(texts, lined_up):
        words = word_sequence(text.as_py()) if lines.is_valid else None
        found.append([dict(zip(OVERLAP, (line["item_id"], *run))) for line in lines.as_py() or []
                      for run in shared_runs(words, word_sequence(line["passage"]), line["shift"])])
    return pa.array(found, pa.list_(pa.struct([(n, pa.int64() if n == "item_id" else pa.int32()) for n in OVERLAP])))


def _with_overlaps(docs: DataFrame, benchmark: DataFrame, shortest: int) -> DataFrame:
    """``docs`` as struct ``doc`` with the array ``found`` of their overlaps."""
    ship_code(docs.sparkSession)
    found = alignments(docs, benchmark, Scratch(docs.sparkSession), shortest)
    overlaps = F.arrow_udf(_overlaps, "array<struct<item_id: bigint, doc_start: int, item_start: int, n_words: int, "
                                      "n_substituted: int>>")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("text").alias("text_key"))
    return keyed.join(found, "text_key", "left").select("doc", F.when(
        F.col("lined_up").isNotNull() & F.col("doc.text").isNotNull(), overlaps("doc.text", "lined_up")).alias("found"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST_ITEM) -> DataFrame:
    """One row for each overlap of a document with a benchmark item.

    An overlap has at least 13 words of which any 13 neighbours differ in
    two at most; a passage copied in parts gives a row for each.  Items of
    ``shortest`` to 12 words must occur whole; shorter ones are left out, as
    they can't be told from ordinary phrases.  Documents with a null text or
    no overlap give no row; repeated rows give repeated overlaps.  Rows of
    the benchmark with a null item_id or text are left out.
    """
    found = _with_overlaps(docs.select("doc_id", "text"), benchmark, shortest)
    return found.where(F.size("found") > 0).select(F.col("doc.doc_id").alias("doc_id"), F.inline("found"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST_ITEM) -> DataFrame:
    """The documents that have no overlap with the benchmark, columns unchanged."""
    return (_with_overlaps(docs, benchmark, shortest)
            .where(F.col("found").isNull() | (F.size("found") == 0)).select("doc.*"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with the position and length of each."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
