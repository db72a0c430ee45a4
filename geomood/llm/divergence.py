"""How each source's use of words differs from its language and from the other sources.

The terms that enough documents of a language use are sorted and built into
minimal transducers that number them in order.  The texts are then read again
through the transducers, which counts every kept term by its number, and all
further work is on numbers: their order is the order of the terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomood.llm.automata import Automaton, Transducer
from geomood.llm.store import Scratch, ship_code
from geomood.sources.tables import read_table

# UTF-8 bytes of a text, lower-cased in A-Z, with ASCII other than letters as a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0x80 else 32 for b in range(256))
HELD_TERMS = 400_000
TERMS_TOGETHER = 250_000
SENT_BYTES = 128 << 20
CELLS_TOGETHER = 1 << 18
SCALE = 1_000_000_000
REPORTED = 10
ARRAYS = ["keys", "targets", "skipped", "final"]


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def _texts(docs: DataFrame) -> DataFrame:
    """Language, source and UTF-8 text of every document; null counts as empty."""
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents using each term, by language, as far as one task has seen them."""
    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()),
                 pa.array(list(found.values()), pa.int64())], names=["lang", "term", "docs"])

    counts: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
            counts[lang].update(set(terms_of(text.as_py())))
            if len(counts[lang]) > HELD_TERMS:
                yield from rows({lang: counts.pop(lang)})
    yield from rows(counts)


def _build_transducers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of up to ``TERMS_TOGETHER`` sorted terms of a language."""
    def row(lang: str, terms: list[bytes]) -> pa.RecordBatch:
        built = Automaton(terms).table()
        return pa.RecordBatch.from_pylist([{
            "lang": lang, "first": terms[0], "terms": len(terms), "root": built.root,
            **{name: getattr(built, name).tobytes() for name in ARRAYS}}], schema=schema)

    schema = pa.schema([("lang", pa.string()), ("first", pa.binary()), ("terms", pa.int64()), ("root", pa.int64()),
                        *((name, pa.binary()) for name in ARRAYS)])
    lang, held = None, []
    for batch in batches:
        for next_lang, term in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if held and (next_lang != lang or len(held) >= TERMS_TOGETHER):
                yield row(lang, held)
                held = []
            lang = next_lang
            held.append(term)
    if held:
        yield row(lang, held)


class Numbered:
    """A transducer whose numbers start after those of the language's earlier ones."""

    def __init__(self, row, before: int):
        keys, targets, skipped = (np.frombuffer(row[name], np.int64) for name in ARRAYS[:3])
        self.lang, self.before, self.terms = row.lang, before, row.terms
        self.transducer = Transducer(keys, targets, skipped, np.frombuffer(row.final, bool), row.root)


def _in_loads(spark: SparkSession, built: DataFrame) -> Iterator[list[Numbered]]:
    """The transducers in order, in loads of at most ``SENT_BYTES`` (or one transducer)."""
    size = sum((F.octet_length(name) for name in ARRAYS), F.lit(0))
    before = F.coalesce(F.sum("terms").over(
        Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = built.select("lang", "first", size.alias("size"), before.alias("before")).orderBy("lang", "first").collect()
    load, held = [], 0
    for at, entry in enumerate(listed):
        load.append(entry)
        held += entry.size
        if at + 1 == len(listed) or held + listed[at + 1].size > SENT_BYTES:
            befores = {(e.lang, bytes(e.first)): e.before for e in load}
            wanted = ((F.struct("lang", "first") >= F.struct(F.lit(load[0].lang), F.lit(bytes(load[0].first))))
                      & (F.struct("lang", "first") <= F.struct(F.lit(entry.lang), F.lit(bytes(entry.first)))))
            yield [Numbered(row, befores[row.lang, bytes(row.first)]) for row in built.where(wanted).collect()]
            load, held = [], 0


def _recount(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Read texts through the transducers: occurrences of each numbered term, by language and source."""
    def rows(counts: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            words, n = list(found), np.fromiter(found.values(), np.int64, len(found))
            for numbered in sent.value:
                if numbered.lang == lang:
                    numbers = numbered.transducer.positions(words)
                    kept = numbers >= 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * kept.sum(), pa.string()), pa.array([source] * kept.sum(), pa.string()),
                         pa.array(numbers[kept] + numbered.before), pa.array(n[kept])],
                        names=["lang", "source", "term", "n"])

    def run(batches):
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found = counts[lang, source]
                held -= len(found)
                found.update(terms_of(text.as_py()))
                held += len(found)
                if held > HELD_TERMS:
                    yield from rows(counts)
                    counts.clear()
                    held = 0
        yield from rows(counts)
    return run


def _spell(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The terms of rows (lang, source, term number, value, rank)."""
    def run(batches):
        for batch in batches:
            lists = batch.to_pylist()
            for row in lists:
                row["item"] = next((n.transducer.string(row["term"] - n.before).decode() for n in sent.value
                                    if n.lang == row["lang"] and n.before <= row["term"] < n.before + n.terms), None)
            yield pa.RecordBatch.from_pylist(
                [{k: row[k] for k in ("lang", "source", "item", "value", "rank")} for row in lists if row["item"]],
                schema=pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()),
                                  ("value", pa.int64()), ("rank", pa.int32())]))
    return run


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / total) in three exact steps, as the product may pass 64 bits."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(groups) -> Callable:
    """Differences over one stretch of a language's terms: sums between sources, and each source's top terms.

    ``groups`` maps a language to the terms in a stretch, all its kept terms, its sources and their totals.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("other", pa.string()),
                        ("term", pa.int64()), ("value", pa.int64())])

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang, stretch = key[0].as_py(), key[1].as_py()
        width, kept, sources, totals = groups.value[lang]
        first = stretch * width
        width = min(width, kept - first)
        counts = np.zeros((len(sources), width), np.int64)
        row_of = {source: i for i, source in enumerate(sources)}
        rows = np.fromiter((row_of[s] for s in table.column("source").to_pylist()), np.int64, table.num_rows)
        counts[rows, table.column("term").to_numpy() - first] = table.column("n").to_numpy()
        p = shares(counts + 2, (totals + 2 * kept)[:, None])
        whole = shares(counts.sum(0) + 2, totals.sum() + 2 * kept)
        found = []
        for i, source in enumerate(sources):
            sums = difference(p[i], p).sum(1)
            found += [(lang, source, other, None, int(v)) for other, v in zip(sources, sums) if other != source]
            above = np.flatnonzero((counts[i] > 0) & (p[i] > whole))
            values = difference(p[i, above], whole[above])
            best = np.lexsort((above, -values))[:REPORTED]
            found += [(lang, source, None, int(first + above[b]), int(values[b])) for b in best]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
    return run


def _width(sources: int) -> int:
    """Terms compared together, so that a task holds about ``CELLS_TOGETHER`` counts."""
    return max(1, CELLS_TOGETHER // sources)


def source_divergence(docs: DataFrame, fewest_docs: int = 10) -> DataFrame:
    """What sets the sources of each language apart: lang, source, part, item, value, rank.

    Terms are runs of ASCII letters and other characters beyond ASCII, of
    which those in ``fewest_docs`` documents of a language are kept.  Part
    ``pair`` gives each other source of the language with their summed
    difference; part ``term`` the ten terms that most set the source apart
    from its language.  Null columns count as empty.  Ranks follow the value,
    largest first, then the UTF-8 order of the items.

    All transducers together may outgrow a task, so they are sent in loads of
    bounded size, each read through by all texts.  The list of sources is sent too:
    the result has a row for every two of them, so the list is small beside it.
    """
    spark = docs.sparkSession
    ship_code(spark)
    scratch = Scratch(spark)
    texts = _texts(docs)
    kept = (texts.mapInArrow(_document_frequencies, "lang string, term binary, docs long")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= fewest_docs))
    built = scratch.keep(kept.select("lang", "term").orderBy("lang", "term").mapInArrow(
        _build_transducers, "lang string, first binary, terms long, root long, "
                            + ", ".join(f"{name} binary" for name in ARRAYS)))
    loads = [spark.sparkContext.broadcast(load) for load in _in_loads(spark, built)]
    counts = texts.limit(0).select("lang", "source", F.lit(0).cast("long").alias("term"), F.lit(0).cast("long").alias("n"))
    for load in loads:
        counts = counts.unionByName(texts.mapInArrow(_recount(load), "lang string, source string, term long, n long"))
    counts = scratch.keep(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")))

    groups = texts.select("lang", "source").distinct()
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    vocabulary = {row.lang: row.terms for row in built.groupBy("lang").agg(F.sum("terms").alias("terms")).collect()}
    by_lang = defaultdict(list)
    for row in totals.collect():
        by_lang[row.lang].append((row.source, row.n or 0))
    sent = spark.sparkContext.broadcast({
        lang: (_width(len(found)), vocabulary.get(lang, 0), [s for s, _ in found], np.array([n for _, n in found], np.int64))
        for lang, found in by_lang.items()})
    widths = F.create_map(*[F.lit(x) for lang, found in by_lang.items() for x in (lang, _width(len(found)))]) \
        if by_lang else F.lit(None).cast("map<string,int>")
    compared = scratch.keep(
        counts.withColumn("stretch", F.floor(F.col("term") / widths[F.col("lang")]))
        .groupBy("lang", "stretch").applyInArrow(
            _compare(sent), "lang string, source string, other string, term long, value long"))

    sums = compared.where(F.col("other").isNotNull()).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = (groups.join(groups.select("lang", F.col("source").alias("other")), "lang")
             .where(F.col("source") != F.col("other")).join(sums, ["lang", "source", "other"], "left"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    result = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                          F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", F.row_number().over(by_value))
    by_number = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "term")
    top = (compared.where(F.col("term").isNotNull()).withColumn("rank", F.row_number().over(by_number))
           .where(F.col("rank") <= REPORTED).select("lang", "source", "term", "value", "rank"))
    for load in loads:
        spelt = top.mapInArrow(_spell(load), "lang string, source string, item string, value long, rank int")
        result = result.unionByName(spelt.withColumn("part", F.lit("term")))
    return result


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of every source of documents differs from its language and from other sources."""
    return source_divergence(read_table(spark, data_dir, "documents"))
