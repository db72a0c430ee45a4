"""Token counts of a byte-level merge vocabulary, without producing tokens.

A text is split into pieces by the vocabulary's pattern.  Each piece starts
as one symbol per byte in a linked list, and a heap gives the adjacent pair
with the lowest merge rank until no pair can merge.  Every merge removes one
symbol, so a piece has as many tokens as bytes less merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomood.llm.store import send_file
from geomood.sources.tables import read_table

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 700_000
REMEMBERED_LENGTH = 40
POSITION = (1 << 32) - 1


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceCounts(dict):
    """Tokens of each piece of text; pieces seen before are remembered up to a bound."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        read = json.loads(vocabulary)
        if read.get("normalizer") or read["pre_tokenizer"].get("type") != "ByteLevel":
            raise ValueError("not a byte-level merge vocabulary")
        self.prefix = read["pre_tokenizer"]["add_prefix_space"]
        letters = byte_letters()
        numbers = {letter: byte for letter, byte in letters.items()}
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(read["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            key = numbers[left] << 32 | numbers[right]
            merged = numbers.setdefault(left + right, len(numbers))
            self.merges.setdefault(key, (rank, merged))
        added = [t["content"] for t in read.get("added_tokens", [])]
        added.sort(key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.split = regex.compile(PIECES).findall

    def __missing__(self, piece: str) -> int:
        tokens = self.count_piece(piece.encode("utf-8", "replace"))
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = tokens
        return tokens

    def count_piece(self, data: bytes) -> int:
        """Merge the bytes of one piece, lowest rank first and leftmost on ties."""
        size, merges = len(data), self.merges
        symbols = [*data, -1]
        heap = []
        for at in range(size - 1):
            if found := merges.get(symbols[at] << 32 | symbols[at + 1]):
                heap.append(found[0] << 32 | at)
        if not heap:
            return size
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        left = size
        while heap:
            top = heappop(heap)
            at = top & POSITION
            follower = after[at]
            found = merges.get(symbols[at] << 32 | symbols[follower])
            if not found or found[0] != top >> 32:
                continue
            left -= 1
            symbols[at], symbols[follower] = found[1], -1
            after[at] = follower = after[follower]
            before[follower] = at
            if follower < size and (pair := merges.get(found[1] << 32 | symbols[follower])):
                heappush(heap, pair[0] << 32 | at)
            if (previous := before[at]) >= 0:
                if pair := merges.get(symbols[previous] << 32 | found[1]):
                    heappush(heap, pair[0] << 32 | previous)
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text; an added special string inside it is one token."""
        parts = self.added.split(text) if self.added else [text]
        total = len(parts) - 1
        for part in parts:
            if self.prefix and part and not part[0].isspace():
                part = " " + part
            total += sum(map(self.__getitem__, self.split(part)))
        return total


_loaded: dict[int, PieceCounts] = {}


def counter(vocabulary: bytes) -> PieceCounts:
    """The vocabulary's counter, kept while the Python worker lives."""
    key = hash(vocabulary)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceCounts(vocabulary)
    return _loaded[key]


def _count_batches(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        counts = counter(vocabulary.value)
        for batch in batches:
            tokens = [counts.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """Token count of every text: doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary_path`` is a byte-level merge vocabulary in JSON.  One row
    per input row, in no order; a null text counts as empty and has no
    tokens.  Repeated rows and null ids pass through; other columns are
    ignored.  No rows are shuffled.
    """
    vocabulary = send_file(docs.sparkSession, vocabulary_path)
    texts = docs.select("doc_id", "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    counted = texts.mapInArrow(_count_batches(vocabulary), schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a 512-token context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
