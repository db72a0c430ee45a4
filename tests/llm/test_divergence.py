"""Divergence of sources against a plain count, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from geomood.llm import divergence

RANDOM = random.Random(4)
WORDS = ["Wort", "élève", "ÉLÈVE", "can't", "日本語", "a", "zz", "naïve", "the", *("w" + chr(97 + i) for i in range(26))]


def plain(rows, fewest):
    """The same report by counting everything."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    result = set()
    for lang in docs.keys() | {lang for lang, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= fewest]
        groups = {s: {t: c[t] for t in kept} for (lg, s), c in counts.items() if lg == lang}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}

        def share(c):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q)**2 // (p + q)
        p, q = {s: share(c) for s, c in groups.items()}, share(whole)
        for s in groups:
            parts = {"pair": {o: sum(f(p[s][t], p[o][t]) for t in kept) for o in groups if o != s},
                     "term": {t: f(p[s][t], q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]}}
            for part, values in parts.items():
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
                result |= {(lang, s, part, item, v, rank) for rank, (item, v) in enumerate(ranked, 1)
                           if part == "pair" or rank <= 10}
    return result


def made_up_rows():
    rows = [(" ".join(RANDOM.choices(WORDS[i % 5:], k=RANDOM.randint(0, 40))) + RANDOM.choice(["", "!\t", "🙂"]),
             RANDOM.choice(["en", "de", None]), RANDOM.choice(["s0", "s0", "s1", "ß", None])) for i in range(260)]
    return rows + rows[:20] + [(None, "en", "s9"), ("rare words only", "xx", "s0"), ("", "xx", "s1"), (None, None, None)]


def test_report_equals_plain_counting(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    docs = docs.withColumn("term", F.lit(1)).withColumn("n", F.lit("x"))
    want = plain(rows, 10)
    got = [tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank"))
           for r in divergence.source_divergence(docs).collect()]
    assert len(got) == len(want) > 80 and set(got) == want


def test_several_loads_and_stretches(spark, monkeypatch):
    """A vocabulary in many transducers, sent one by one, gives the same report."""
    rows = made_up_rows()
    for name, value in (("TERMS_TOGETHER", 9), ("SENT_BYTES", 1), ("CELLS_TOGETHER", 12), ("HELD_TERMS", 20)):
        monkeypatch.setattr(divergence, name, value)
    batches = divergence._build_transducers(iter([divergence.pa.RecordBatch.from_pydict(
        {"lang": ["a"] * 20, "term": [b"t%02d" % i for i in range(20)]})]))
    assert [b.to_pylist()[0]["terms"] for b in batches] == [9, 9, 2]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    got = {tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank"))
           for r in divergence.source_divergence(docs).collect()}
    assert got == plain(rows, 10)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0


def test_shares_beyond_64_bits():
    counts, total = np.array([3, 10**14, 7 * 10**14 + 1]), 7 * 10**14 + 3
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * int(c) // total for c in counts]
