"""Training-text operators against libraries, brute force and round trips, on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomood.llm import (contamination, languages, near_duplicates, neighbours, piece_codec, quality, revisits,
                         token_counts, token_files)

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(900)]
ODD = [None, "", "   ", "\n\n", "a", "Ünï 日本語 🙂👍🏽\r\n\tx", "<|endoftext|> b<s>", "x" * 3000, "▁ a  b "]


def text(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with extra columns whose names clash with those the operators make."""
    rows = [(i, t) for i, t in enumerate([*ODD, *(text(RANDOM.randint(1, 400)) for _ in range(60))])]
    rows += [rows[-1], (None, text(20))]
    return (spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
            .withColumn("node", F.lit(1)).withColumn("n_tokens", F.lit("x")).withColumn("digest", F.lit(None).cast("int")))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = docs.select("doc_id", "text").collect()
    got = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in rows]
    key = lambda x: (x[0] is None, x[0] or 0, x[1:])
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in got), key=key) == sorted(want, key=key)
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_piece_encoding_equals_the_library(docs):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in piece_codec.encode_pieces(docs, vocabulary("piece_bpe_32k.model")).collect():
        assert row.ids == library.encode(texts[row.doc_id])
        assert row.decoded == (library.decode(row.ids) if row.ids else "")
    for row in piece_codec.piece_digests(docs, vocabulary("piece_bpe_32k.model")).collect():
        ids = library.encode(texts[row.doc_id])
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest() and row.n_tokens == len(ids)


def test_pieces_of_a_word_are_learnt_once():
    """Marks around a word don't make it a new one."""
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    value = "a blorst, blorst. blorst?! (blorst) 7blorst Ünï日本語blorst\u0301 blorst²."
    assert codec.encode(value) == codec.library.encode(value)
    assert sum("blorst" in word for word in codec.words) == 2  # after a space, and after another character


def test_token_files_round_trip(spark, docs, workdir):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    one_each = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_files.write_token_files(one_each, vocabulary("word_bpe_49k.json"), f"{workdir}/ids")
    got = sorted(token_files.read_token_files(spark, f"{workdir}/ids").collect())
    start = 0
    for row, source in zip(got, sorted(one_each.select("doc_id", "text").collect()), strict=True):
        ids = np.array([*library.encode(source.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (source.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_damaged_token_block_is_found():
    ids = np.random.default_rng(1).integers(0, 40_000, 9000).astype("<u4")
    row = token_files._row([1, 2], [ids[:5000], ids[5000:]])
    assert np.array_equal(np.concatenate(token_files.read_documents(row)), ids)
    row["blocks"][0] = row["blocks"][0][:20] + bytes([row["blocks"][0][20] ^ 1]) + row["blocks"][0][21:]
    with pytest.raises(ValueError):
        token_files.read_documents(row)


def shingle_set(value: str | None) -> set:
    words = (value or "").encode().lower().split()
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    texts = [*ODD, "one two", "ONE  two", None]
    for size in (8, 30, 120):
        base = text(size).split(" ")
        for edits in (0, 0, 1, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[RANDOM.randrange(size)] = RANDOM.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [text(60) for _ in range(20)]
    sets = [shingle_set(t) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("node", F.lit("x"))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == smallest
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(smallest)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_one_form(spark):
    """Filled-in copies that resemble their form but not each other."""
    form = text(200).split(" ")
    texts = [" ".join(form)]
    for _ in range(600):
        words = list(form)
        for at in RANDOM.sample(range(len(words)), 5):
            words[at] = "".join(RANDOM.choices("qrstuvwxyz", k=6))
        texts.append(" ".join(words))
    sets = [shingle_set(t) for t in texts]
    alike = {at for at, own in enumerate(sets) if 100 * len(own & sets[0]) >= 75 * len(own | sets[0])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id for r in near_duplicates.near_duplicates(docs).collect() if r.component_id == 0}
    assert len(alike) > 500 and alike <= got


def test_crowded_regions_are_joined_once(spark, monkeypatch, capsys):
    """Centres are found in stored rows, not by joining a large group's rows anew for every use."""
    plans, central_pairs = [], near_duplicates.central_pairs

    def explained(rows, links):
        capsys.readouterr()
        rows.explain()
        plans.append(capsys.readouterr().out)
        return central_pairs(rows, links)

    monkeypatch.setattr(near_duplicates, "central_pairs", explained)
    form = text(60)
    docs = spark.createDataFrame([(at, f"{form} n{at}") for at in range(80)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}
    assert plans and not any("Join" in plan for plan in plans)


def test_sketches_estimate_similarity():
    """Sets of 1 to 5,000 values: pairs at the limit of similarity stay above the limit for sketches."""
    generator = np.random.default_rng(5)
    for size in (1, 7, 40, 150, 700, 5000):
        for _ in range(100):
            values = np.unique(generator.integers(0, 2**64, size, np.uint64, endpoint=False))
            shared = -(-3 * len(values) // 4)
            one, other = (np.frombuffer(near_duplicates.sketch(x), np.uint8)[None] for x in (values, values[np.sort(
                generator.permutation(len(values))[:shared])]))
            assert near_duplicates.sketched_similarity(one, one)[0] == 1
            assert near_duplicates.sketched_similarity(one, other)[0] >= near_duplicates.SKETCH_LIKELY
    empty = np.frombuffer(near_duplicates.sketch(np.zeros(0, np.uint64)), np.uint8)[None]
    assert near_duplicates.sketched_similarity(empty, one)[0] == 0


def test_components_confirm_their_best_candidates(spark):
    """A class keeps its best pairs with a large component, and every pair with classes of their own."""
    rows = [(0, other, 0, 7, other / 1000) for other in range(100, 150)] + [(0, other, 0, other, 0.7) for other in range(200, 230)]
    pairs = spark.createDataFrame(rows, "a long, b long, a_component long, b_component long, alike double")
    kept = {r.b for r in near_duplicates.best_between(pairs).collect()}
    assert kept == {*range(150 - near_duplicates.LINKS_BETWEEN, 150), *range(200, 230)}


def test_benchmark_overlaps_tolerate_two_substitutions(spark):
    item, short = text(30).split(" "), text(8)
    changed = list(item)
    changed[7], changed[20] = "qq", "rr"
    docs = spark.createDataFrame([
        (1, f"{text(50)} {' '.join(item).upper()}, {text(9)}"), (2, f"{text(5)} {' '.join(changed)}"), (3, text(300)),
        (4, None), (5, f"a {short}!"), (6, " ".join(item[:12])), (7, " ".join(item[10:24]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, short), (12, "too short"), (13, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.benchmark_overlaps(docs, benchmark).collect()}
    assert set(got) == {(1, 10), (2, 10), (5, 11), (7, 10)}
    assert (got[1, 10].doc_start, got[1, 10].n_words, got[2, 10].n_substituted) == (50, 30, 2)
    assert {r.doc_id for r in contamination.without_benchmark_passages(docs, benchmark).collect()} == {3, 4, 6}


def test_languages_of_held_out_and_mixed_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = languages.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    right = got.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = languages.fit_languages(docs)
    english, german = (docs.where(F.col("lang") == x).orderBy("doc_id").first().text.split()[:60] for x in ("en", "de"))
    lang, _, spans = model.label([" ".join(english + german[:40])])[0]
    assert lang == "en" and [s[2] for s in spans] == ["en", "de"] and abs(spans[0][1] - 60) <= 3
    assert [x[0] for x in model.label(["", "12 !?"])] == ["und", "und"]


def test_quality_of_held_out_documents(spark, data_root):
    got = quality.document_quality(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.95


def test_pair_score_equals_the_sum_over_pairs():
    random = np.random.default_rng(3)
    model = quality.FactorisationMachine(0.1, random.normal(size=6), random.normal(size=(6, 3)))
    where, values = np.array([0, 2, 5]), np.array([0.5, 1.0, 2.0])
    pairs = sum(model.vectors[where[i]] @ model.vectors[where[j]] * values[i] * values[j] for i in range(3) for j in range(i))
    assert np.isclose(model.score(where, values), 1 / (1 + np.exp(-(0.1 + model.weights[where] @ values + pairs))))


def test_nearest_neighbours_with_equal_and_broken_vectors(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=8).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 430)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    points = np.array([v for _, v in rows[:430]])
    for query in (0, 100, 200, 300, 400):
        far = ((points - points[query]) ** 2).sum(1)
        want = [i for i in np.lexsort((np.arange(430), far)) if i != query][:10]
        assert [v for _, v in sorted(got[query])] == want
    assert set(got) == {0, 100, 200, 300, 400}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://A.org:80/x", "2024-01-01 10:00:00", 200, {"ETag": "1", "Age": "5"}, "old"),
            (2, "http://a.org/x#top", "2024-01-02 10:00:00", 200, {"ETag": "2", "Content-Length": "3"}, "new"),
            (3, "http://a.org/x", "2024-01-01 12:00:00", 304, {"etag": 'W/1', "Content-Length": "0", "Age": "9"}, None),
            (4, "http://a.org/x", "2024-01-02 10:00:00", 304, {"etag": "2"}, None),
            (5, "http://a.org/x", "2024-01-03 10:00:00", 304, {"etag": "1"}, None),
            (6, "http://a.org/y", "2024-01-03 10:00:00", 304, None, None), (7, None, None, 304, None, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at string, status int, "
                                          "headers map<string,string>, body string")
    records = records.withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.state, r.source_id, r.body) for i, r in got.items()} == {
        3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", None, None),
        6: ("unknown", None, None), 7: ("unknown", None, None)}
    assert got[3].headers == {"etag": "W/1", "age": "9"} and got[4].headers == {"etag": "2", "content-length": "3"}
