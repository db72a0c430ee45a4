"""Token-id files: an adaptive range coder driven by mixed context predictions.

A file set is a folder of Parquet rows, one for each run of documents in
ascending order of doc_id.  A row lists its documents with their lengths and
holds their ids in blocks of 4096.  Every block is coded on its own: it
starts from empty statistics and carries a checksum of its ids.

An id is coded as 4-bit digits, the highest first.  Three tables count the
digits seen after the digits before them in the same id (order 0), after
the previous id too (order 1) and after the previous two ids (order 2).
The longer contexts count for more, and the sum drives the arithmetic coder.  Blocks of a row are coded
side by side as lanes of NumPy arrays.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geomood.llm.store import Scratch, send_file
from geomood.sources.tables import read_table

BLOCK = 4096
LANES = 1024
ROWS = (512, 512, 1024)
STEPS = (24, 48, 96)
HIGHEST = 20
MASK = np.int64(0xFFFFFFFF)
TOP, BOTTOM = 1 << 24, 1 << 16
REMEMBERED = 500_000
FORMAT = ("doc_ids array<long>, lengths array<long>, digits int, "
          "checksums array<long>, blocks array<binary>")


class Mixer:
    """Digit counts of each lane in three contexts."""

    def __init__(self, lanes: int):
        self.counts = [np.zeros((lanes * rows, 16), np.uint16) for rows in ROWS]
        self.base = [np.arange(lanes, dtype=np.int64) * rows for rows in ROWS]
        self.one = np.zeros(lanes, np.int64)
        self.two = np.zeros(lanes, np.int64)

    def predict(self, digit: int, before: np.ndarray) -> np.ndarray:
        """Summed frequencies of the next digit, from 0 to the total, for all running lanes."""
        n = len(before)
        place = before + (0, 1, 17)[digit] if digit < 3 else 273 + before * 31 % 239
        first = (self.one[:n] * 40503 + place * 2654435761) >> 7
        second = (self.one[:n] * 40503 + self.two[:n] * 48271 * 65537 + place * 2654435761) >> 9
        self.rows = [self.base[0][:n] + place, self.base[1][:n] + (first & 511), self.base[2][:n] + (second & 1023)]
        mixed = self.counts[0].take(self.rows[0], 0)
        mixed += self.counts[1].take(self.rows[1], 0)
        mixed += self.counts[2].take(self.rows[2], 0)
        mixed += 1
        sums = np.zeros((n, 17), np.int32)
        np.cumsum(mixed, axis=1, dtype=np.int32, out=sums[:, 1:])
        return sums

    def learn(self, digits: np.ndarray) -> None:
        """Count the digits; a context's counts are halved when one gets too high for 16 bits a sum."""
        for counts, rows, step in zip(self.counts, self.rows, STEPS, strict=True):
            flat, at = counts.reshape(-1), rows * 16 + digits
            value = flat[at] + np.uint16(step)
            flat[at] = value
            if len(full := rows[value > HIGHEST * step]):
                counts[full] >>= 1

    def next_id(self, ids: np.ndarray) -> None:
        self.two[:len(ids)] = self.one[:len(ids)]
        self.one[:len(ids)] = ids


def _normalise(low: np.ndarray, span: np.ndarray, shifted) -> None:
    """Move settled bytes out of every lane's interval; ``shifted`` gets the lanes that move one."""
    while True:
        settled = (low ^ (low + span)) < TOP
        narrow = ~settled & (span < BOTTOM)
        span[narrow] = -low[narrow] & (BOTTOM - 1)
        lanes = np.flatnonzero(settled | narrow)
        if not len(lanes):
            return
        shifted(lanes)
        low[lanes] = (low[lanes] << 8) & MASK
        span[lanes] = (span[lanes] << 8) & MASK


def encode_blocks(blocks: list[np.ndarray], digits: int) -> list[bytes]:
    """Code blocks of ids; all but the last have equal lengths."""
    count, size = len(blocks), len(blocks[0])
    ids = np.zeros((size, count), np.int64)
    for lane, block in enumerate(blocks):
        ids[:len(block), lane] = block
    mixer = Mixer(count)
    low, span = np.zeros(count, np.int64), np.full(count, MASK)
    out, filled = np.zeros((count, size * digits + 8), np.uint8), np.zeros(count, np.int64)
    for t in range(size):
        n = count if t < len(blocks[-1]) else count - 1
        before = np.zeros(n, np.int64)
        for digit in range(digits):
            own = ids[t, :n] >> 4 * (digits - 1 - digit) & 15
            sums = mixer.predict(digit, before)
            each = np.arange(n)
            share = span[:n] // sums[:, 16]
            start = sums[each, own]
            low[:n] += start * share
            span[:n] = (sums[each, own + 1] - start) * share

            def put(lanes):
                width = np.int64(out.shape[1])
                out.reshape(-1)[lanes * width + filled[lanes]] = low[lanes] >> 24
                filled[lanes] += 1
            _normalise(low[:n], span[:n], put)
            mixer.learn(own)
            before = before << 4 | own
        mixer.next_id(ids[t, :n])
    for shift in (24, 16, 8, 0):
        out[np.arange(count), filled] = low >> shift & 255
        filled += 1
    return [out[lane, :filled[lane]].tobytes() for lane in range(count)]


def decode_blocks(data: list[bytes], sizes: list[int], digits: int) -> list[np.ndarray]:
    """The ids of coded blocks, given how many each holds."""
    count, size = len(data), sizes[0]
    width = max(map(len, data)) + 8
    read = np.frombuffer(b"".join(block.ljust(width, b"\0") for block in data), np.uint8)
    at = np.arange(count, dtype=np.int64) * width + 4
    code = sum(read[at - 4 + i].astype(np.int64) << 8 * (3 - i) for i in range(4))
    mixer = Mixer(count)
    low, span = np.zeros(count, np.int64), np.full(count, MASK)
    ids = np.zeros((size, count), np.int64)
    for t in range(size):
        n = count if t < sizes[-1] else count - 1
        before = np.zeros(n, np.int64)
        for digit in range(digits):
            sums = mixer.predict(digit, before)
            each = np.arange(n)
            share = span[:n] // sums[:, 16]
            own = (sums[:, 1:16] <= ((code[:n] - low[:n]) // share)[:, None]).sum(1)
            start = sums[each, own]
            low[:n] += start * share
            span[:n] = (sums[each, own + 1] - start) * share

            def take(lanes):
                code[lanes] = (code[lanes] << 8 & MASK) | read[np.minimum(at[lanes], len(read) - 1)]
                at[lanes] += 1
            _normalise(low[:n], span[:n], take)
            mixer.learn(own)
            before = before << 4 | own
        ids[t, :n] = before
        mixer.next_id(before)
    return [ids[:n, lane].astype("<u4") for lane, n in enumerate(sizes)]


class WordIds:
    """Ids of white-space separated words; such vocabularies drop the space between them."""

    def __init__(self, vocabulary: bytes):
        self.known: dict[str, bytes] = {}
        self.library = Tokenizer.from_buffer(vocabulary)
        sample = self.library.encode("a b\n c", add_special_tokens=False).ids
        parts = [self.library.encode(word, add_special_tokens=False).ids for word in "abc"]
        if sample != [number for part in parts for number in part]:
            raise ValueError("not a vocabulary that drops white space")

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        if new := list(set(words).difference(self.known)):
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = list(set(words))
            found = self.library.encode(" ".join(new), add_special_tokens=False)
            at = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found.offsets))
            starts = np.cumsum([0, *(len(word) + 1 for word in new)])
            cuts, ids = (4 * np.searchsorted(at, starts)).tolist(), np.array(found.ids, "<u4").tobytes()
            self.known.update((word, ids[a:b]) for word, a, b in zip(new, cuts, cuts[1:], strict=False))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


def _row(names: list[int], ids: list[np.ndarray]) -> dict:
    flat = np.concatenate(ids)
    blocks = [flat[at:at + BLOCK] for at in range(0, len(flat), BLOCK)]
    digits = max(1, -(-int(flat.max()).bit_length() // 4))
    coded = [x for at in range(0, len(blocks), LANES) for x in encode_blocks(blocks[at:at + LANES], digits)]
    return {"doc_ids": names, "lengths": [len(x) for x in ids], "digits": digits,
            "checksums": [zlib.crc32(block.tobytes()) for block in blocks], "blocks": coded}


ARROW_FORMAT = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("digits", pa.int32()),
                          ("checksums", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])


def write_token_files(docs: DataFrame, vocabulary_path: str, path: str, end_id: int = 2) -> None:
    """Encode every text, append ``end_id`` to each and write the ids in ascending order of doc_id.

    A null text is written as an empty one.  Rows with a null doc_id come
    first, repeated ones stay next to each other.  The range partitions of
    doc_id are cut by sampled quantiles, so no task sorts the whole table.
    """
    vocabulary = send_file(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, end = WordIds(vocabulary.value), np.array([end_id], "<u4")
        names, ids, size = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                names.append(name.as_py())
                ids.append(np.concatenate([words.encode(text.as_py() or ""), end]))
                size += len(ids[-1])
                if size >= BLOCK * LANES:
                    yield pa.RecordBatch.from_pylist([_row(names, ids)], ARROW_FORMAT)
                    names, ids, size = [], [], 0
        if names:
            yield pa.RecordBatch.from_pylist([_row(names, ids)], ARROW_FORMAT)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, FORMAT).write.parquet(path))


def read_documents(row: dict) -> list[np.ndarray]:
    """The ids of each document in one row of a token file; raises on a wrong checksum."""
    total, blocks = sum(row["lengths"]), row["blocks"]
    sizes = [min(BLOCK, total - at) for at in range(0, total, BLOCK)]
    found = [x for at in range(0, len(blocks), LANES)
             for x in decode_blocks(blocks[at:at + LANES], sizes[at:at + LANES], row["digits"])]
    for ids, checksum in zip(found, row["checksums"], strict=True):
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError(f"damaged block in the row that starts with document {row['doc_ids'][0]}")
    return np.split(np.concatenate(found), np.cumsum(row["lengths"])[:-1])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start, n_tokens, ids_crc32, n_coded_bytes of their row.

    ``start`` counts the ids of all documents before.  It comes from the
    rows' own totals, one small record for some four million ids.
    """
    rows = spark.read.schema(FORMAT).parquet(path)
    totals = rows.select(F.col("doc_ids")[0].alias("first"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
                         .alias("total"), F.col("checksums")[0].alias("checksum")).collect()
    totals.sort(key=lambda r: (r["first"] is not None, r["first"] or 0, r["checksum"]))
    starts, at = {}, 0
    for row in totals:
        starts[row["first"], row["checksum"]] = at
        at += row["total"]
    sent = spark.sparkContext.broadcast(starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = read_documents(row)
                begin = sent.value[row["doc_ids"][0], row["checksums"][0]]
                lengths = np.array(row["lengths"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begin + np.cumsum(lengths) - lengths),
                     pa.array(lengths), pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                     pa.array(np.full(len(ids), sum(map(len, row["blocks"])), np.int64))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "n_coded_bytes"])

    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, n_coded_bytes long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and describe what is read back from them."""
    path = Scratch(spark).path()
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, path)
    return read_token_files(spark, path)
