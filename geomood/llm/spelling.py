"""Spelling variants: words one edit apart, grouped under the form used far more often.

Two words one edit apart share their first half or their last half.  Words
are therefore dealt by length and half, forwards and backwards, and each such
part becomes a minimal automaton of its own: the states that the whole
vocabulary's automaton can reach after that half.  Composing it with a
one-edit transducer and itself lists the near words of the part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomood.llm.automata import Automaton
from geomood.llm.store import Scratch, ship_code
from geomood.sources.tables import read_table

# Latin-1 bytes of a text, lower-cased in A-Z, with everything but letters as a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
HELD_WORDS = 400_000
DROPPED_ONE_IN = 31


def words_of(text: str) -> list[bytes]:
    """Runs of Latin letters, as one byte a letter."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def misspelt(word: bytes, prefix: int) -> bytes:
    """The word, less one letter for one document and word in 31: typing errors made on purpose.

    ``prefix`` is the checksum of the document's id and a colon.
    """
    number = crc32(word if word.isascii() else word.decode("latin-1").encode(), prefix)
    if number % DROPPED_ONE_IN:
        return word
    at = number % len(word)
    return word[:at] + word[at + 1:]


def _count_words(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
            names=["word", "n"])

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                prefix = crc32(f"{name.as_py()}:".encode())
                found = Counter(w for w in words_of(text.as_py()) if len(w) >= shortest)
                for word, n in found.items():
                    if len(word := misspelt(word, prefix)) >= shortest:
                        counts[word] += n
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)
    return run


def vocabulary(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``(word, n)``: words of at least ``shortest`` letters that occur ``fewest`` times or more.

    Every task counts its own words first, so a frequent word costs one row a task.
    """
    texts = docs.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), "text")
    return (texts.mapInArrow(_count_words(shortest), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def _pairs_of_part(words: list[bytes], backwards: bool, length: int, half: int) -> Iterator[tuple[int, int]]:
    """Near words of one part, given sorted, at least one of them ``length`` letters long."""
    shared = length - half if backwards else half
    for one, other in Automaton(w[shared:] for w in words).one_edit_pairs():
        left, right = words[one], words[other]
        if length in (len(left), len(right)) and not (backwards and left[-half:] == right[-half:]):
            yield one, other


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair of near words, from rows sorted by part."""
    def sorted_rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def rows(found: list) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
            names=["word", "n", "near", "near_n"])

    found: list = []
    for (length, backwards, _), part in groupby(sorted_rows(), key=lambda row: row[:3]):
        part = list(part)
        if len(part) > 1:
            spelt = sorted((row[3][::-1] if backwards else row[3]).encode("latin-1") for row in part)
            counts = {row[3]: row[4] for row in part}
            names = [(w[::-1] if backwards else w).decode("latin-1") for w in spelt]
            for one, other in _pairs_of_part(spelt, backwards, length, (length - 1) // 2):
                for a, b in ((names[one], names[other]), (names[other], names[one])):
                    found.append((a, counts[a], b, counts[b]))
                if len(found) > HELD_WORDS:
                    yield rows(found)
                    found = []
    yield rows(found)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two words one letter apart, in both directions.

    Each word goes to the parts of its own length and of the next: words that
    share their first half, and words that share the rest.  A pair is listed
    by the part of its longer word, and backwards only if the first halves differ.
    """
    length = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("length")
    half = F.floor((F.col("length") - 1) / 2).cast("int")
    sides = F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.expr("left(word, half)").alias("shared")),
        F.struct(F.lit(True).alias("backwards"), F.expr("right(word, length - half)").alias("shared")))).alias("side")
    dealt = (words.select("word", "n", length).withColumn("half", half).select("*", sides)
             .select("length", "side.backwards", "side.shared", "word", "n"))
    parts = ["length", "backwards", "shared"]
    return (dealt.repartition(*parts).sortWithinPartitions(*parts)
            .mapInArrow(_near_words, "word string, n long, near string, near_n long"))


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, root)`` for words with a form, following forms to the last.

    Every turn doubles the steps followed, and each step multiplies the count, so few turns do.
    """
    roots = scratch.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = scratch.keep(roots.join(onward, "root", "left")
                                .select("word", F.coalesce("further", "root").alias("root"),
                                        F.col("further").isNotNull().alias("moved")))
        scratch.drop(roots)
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, factor: int = 10) -> DataFrame:
    """The near words and the preferred form of every word: word, form, root, n, n_near, form_n.

    ``words`` holds each ``word`` once with its count ``n``.  The form is the
    near word of largest count, the first in code-point order on ties, if it
    occurs at least ``factor`` times as often; else null.  ``root`` follows
    forms to the last one and is the word itself if it has none.
    """
    scratch = Scratch(words.sparkSession)
    ship_code(words.sparkSession)
    words = scratch.keep(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = words.join(near, "word", "left")
    preferred = -F.col("best.less") >= factor * F.col("n")
    grouped = scratch.keep(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(preferred, F.col("best.near")).alias("form"), F.when(preferred, -F.col("best.less")).alias("form_n")))
    roots = _roots(grouped.where(F.col("form").isNotNull()), scratch)
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of seven letters or more in all documents."""
    ship_code(spark)
    return group_spellings(vocabulary(read_table(spark, data_dir, "documents")))
