"""Benchmark overlaps against a comparison of every alignment, on made-up passages and documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from geomood.llm import contamination, neighbours

RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=6)) for _ in range(400)]


def plain(text: str, passage: str) -> set:
    """Runs of every alignment in which any 13 neighbours differ in two words at most."""
    words, own = text.lower().split(), passage.lower().split()
    size, allowed = min(13, len(own)), 2 if len(own) >= 13 else 0
    found = set()
    for shift in range(-len(own), len(words)):
        run = None
        pairs = {i: words[i + shift] != own[i] for i in range(len(own)) if 0 <= i + shift < len(words)}
        for i in [*pairs, None]:
            good = i is not None and i + size - 1 in pairs and sum(pairs[j] for j in range(i, i + size)) <= allowed
            if good:
                run = (run[0], i + size) if run else (i, i + size)
            elif run:
                found.add((run[0] + shift, run[0], run[1] - run[0], sum(pairs[j] for j in range(*run))))
                run = None
    return found


def test_overlaps_equal_comparing_every_alignment(spark):
    items = [" ".join(RANDOM.choices(WORDS, k=n)) for n in (60, 60, 40, 13, 12, 8, 6, 5)]
    texts = [None, "", "one", items[0], items[0] + " " + items[1].upper()]
    first, last = items[0].split()[:20], items[0].split()[-20:]
    texts.append(" ".join(first + RANDOM.choices(WORDS, k=20) + last))
    for _ in range(60):
        copy = " ".join(RANDOM.choices(items, k=2)).split()
        for _ in range(RANDOM.randint(0, 12)):
            copy[RANDOM.randrange(len(copy))] = RANDOM.choice(WORDS)
        texts.append(" ".join(RANDOM.choices(WORDS, k=RANDOM.randint(0, 30)) + copy[RANDOM.randint(0, 20):]))
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5]), (None, items[1])], "doc_id long, text string")
    docs = docs.withColumn("text_key", F.lit("x")).withColumn("found", F.lit(1)).repartition(3)
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (99, items[2]), (None, items[0]), (7, None)],
                                      "item_id long, text string")
    numbered = [*enumerate(items), (99, items[2])]
    want = sorted((str(doc), item, *run) for doc, text in [*enumerate(texts), (5, texts[5]), (None, items[1])]
                  for item, passage in numbered if len(passage.split()) >= 6 for run in plain(text or "", passage))
    got = sorted((str(r.doc_id), *list(r)[1:]) for r in contamination.benchmark_overlaps(docs, benchmark).collect())
    assert got == want and sum(g[:2] == ("5", 0) for g in got) == 4
    shorter = contamination.benchmark_overlaps(docs, benchmark, shortest=5).where("item_id = 7").count()
    assert shorter == sum(len(plain(text or "", items[7])) for text in texts)
    clean = contamination.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted({str(i) for i in range(len(texts))} - {g[0] for g in got})
    for one, other in ((docs.limit(0), benchmark), (docs, benchmark.limit(0))):
        assert contamination.benchmark_overlaps(one, other).count() == 0


def test_a_malformed_first_vector_does_not_hide_the_others(spark):
    rows = [(0, [1.0])] + [(i, [float(i), 1.0]) for i in range(1, 31)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(made, F.col("vec_id") % 10 == 0, 3).collect()
    assert {r.query_id for r in got} == {10, 20, 30} and len(got) == 9 and all(r.vec_id for r in got)
