"""Spelling variants and shards against brute force, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geomood.llm import shards, spelling
from geomood.llm.automata import Automaton

RANDOM = random.Random(11)


def near(a, b) -> bool:
    """One letter inserted, deleted or replaced."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_automaton_numbers_and_pairs_strings():
    for _ in range(60):
        strings = sorted({bytes(RANDOM.choices(b"abc", k=RANDOM.randint(0, 6))) for _ in range(RANDOM.randint(0, 60))})
        automaton = Automaton(strings)
        table = automaton.table()
        assert table.positions([*strings, b"abcabcabc", b"\xff"]).tolist() == [*range(len(strings)), -1, -1]
        assert [table.string(i) for i in range(len(strings))] == strings
        pairs = sorted(tuple(sorted(p)) for p in automaton.one_edit_pairs())
        assert pairs == [(i, j) for i, a in enumerate(strings) for j, b in enumerate(strings) if i < j and near(a, b)]


def edited(word: str) -> str:
    at = RANDOM.randrange(len(word))
    return word[:at] + RANDOM.choice(["", "e", "é", word[at] * 2]) + word[at + RANDOM.randint(0, 1):]


@pytest.fixture(scope="module")
def spelt_docs(spark):
    base = ["straßen", "ÉlèveÉ", "aaaaaaaa", "settlement", "settlements", "x" * 3000, "naïveté×÷", "banana banana"]
    base += ["".join(RANDOM.choices("abcdé", k=RANDOM.randint(6, 10))) for _ in range(12)]
    words = [w for w in base for _ in range(60)]
    words += [edited(RANDOM.choice(base)) for _ in range(700)]
    words += [edited(edited(RANDOM.choice(base))) for _ in range(500)]
    RANDOM.shuffle(words)
    texts = [RANDOM.choice([" ", ", ", "\n", "日"]).join(words[i:i + 40]) for i in range(0, len(words), 40)]
    texts += [None, "", " ", "日本語 🙂", texts[0], texts[0], texts[1].upper()]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit("x"))


def test_spellings_equal_brute_force(spelt_docs):
    counts = Counter()
    for row in spelt_docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{row.doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, nears = {}, {}
    for word, n in counts.items():
        found = [w for w in counts if near(w, word)]
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        nears[word] = len(found)
        forms[word] = best if best and counts[best] >= 10 * n else None
    want = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        want[word] = (word, forms[word], root, counts[word], nears[word], counts.get(forms[word]))
    got = spelling.group_spellings(spelling.vocabulary(spelt_docs.repartition(5))).collect()
    assert len(got) == len(want) > 100 and sum(bool(f) for f in forms.values()) > 20
    assert {r.word: (r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want


def test_forms_are_followed_to_the_last(spark):
    chain = [("settlement", 10_000), ("settlemen", 900), ("settleme", 80), ("settlem", 7), ("settlers", 3), ("another", 5)]
    got = {r.word: r.root for r in spelling.group_spellings(spark.createDataFrame(chain, "word string, n long")).collect()}
    assert got == dict.fromkeys(["settlement", "settlemen", "settleme", "settlem"], "settlement") | {
        "settlers": "settlers", "another": "another"}


def test_no_words(spelt_docs):
    assert spelling.group_spellings(spelling.vocabulary(spelt_docs.limit(0))).count() == 0


def test_shards_hold_equal_bytes(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_TOGETHER", 20)
    texts = [*(["copy " * 60] * 1500), None, "", *("é" * RANDOM.randint(0, 300) for _ in range(3000)), "long" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    docs = docs.withColumn("shard", F.lit("x")).withColumn("key", F.lit(1)).withColumn("lang", F.lit("en"))
    rows = shards.shard_documents(docs, 10).collect()
    assert sorted((r.doc_id, r.text, r.key) for r in rows if r.text is not None) == [
        (i, t, 1) for i, t in enumerate(texts) if t is not None]
    sizes, slots, copies = Counter(), defaultdict(list), set()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        copies |= {r.shard} if r.text == texts[0] else set()
    mean = sum(sizes.values()) / 10
    assert sorted(sizes) == list(range(10)) and max(abs(s - mean) for s in sizes.values()) <= 8016 + 0.002 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 1 < len(copies) <= 6  # a text as large as several shards is cut, and its copies stay next to each other


def test_shards_of_few_or_equal_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 9 + [(None, None)], "doc_id long, text string")
    rows = shards.shard_documents(docs, 4).collect()
    assert len(rows) == 10 and len({r.shard for r in rows if r.text}) == 1
    assert shards.shard_documents(docs.limit(0)).count() == 0


def test_shards_need_no_python(spark):
    docs = spark.createDataFrame([(i, "a" * i) for i in range(50)], "doc_id long, text string")
    assert "Python" not in shards.shard_documents(docs, 3)._jdf.queryExecution().toString().replace("PythonRDD", "")


def test_language_paths_of_many_languages_and_of_none(spark):
    """Best paths against all paths, labels among 200 made-up languages, and no labelled row at all."""
    from itertools import product

    import numpy as np

    from geomood.llm import languages
    random = np.random.default_rng(2)
    texts = [random.normal(0, 9, (n, 3)) for n in (1, 4, 6, 3)]
    for scores, path in zip(texts, languages.best_paths(texts, 5.0)):
        value = lambda p: sum(scores[i, s] for i, s in enumerate(p)) - 5.0 * sum(a != b for a, b in zip(p, p[1:]))
        assert value(path) == pytest.approx(max(map(value, product(range(3), repeat=len(scores)))))
    words = {f"l{i:03d}": "".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for i in range(200)}
    docs = spark.createDataFrame([(i, " ".join([w] * 20), lang) for i, (lang, w) in enumerate(words.items())] * 2 + [(900, None, "l001")],
                                 "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    for rows, want in ((docs, lambda r: r.lang if r.text else "und"), (docs.withColumn("lang", F.lit(None).cast("string")), lambda r: "und")):
        model = languages.fit_languages(rows)
        got = rows.select("text", "lang", languages.language_labels(F.col("text"), model).alias("found")).collect()
        assert len(got) == 401 and all(r.found.lang == want(r) for r in got)
