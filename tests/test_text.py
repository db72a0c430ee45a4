"""Annotation: known examples, the laws every annotation obeys, and sentence choice.

All texts below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geomood.functions import text as tx
from geomood.operators import corpus


def _enrich(spark, texts):
    df = spark.createDataFrame([(str(i), t, []) for i, t in enumerate(texts)],
                               "id string, text string, tokens array<string>")
    return {r.id: r for r in corpus.enrich(df.withColumn("sentiment", F.lit(0.0))).collect()}


def test_known_term_examples(spark):
    out = _enrich(spark, ["Better later than never",
                          "The central office closes regional Offices ",
                          "She was wakening this morning"])
    assert len(out["0"].tokens) == 3
    assert len(out["1"].tokens) == 4 and "office" in out["1"].tokens
    assert {"be", "waken"} <= set(out["2"].tokens)
    assert not {"she", "this"} & set(out["2"].tokens)


def test_names_mentions_urls_kept_lower_case_and_neutral(spark):
    out = _enrich(spark, ["\U0001F600 In on Melbourne @Bob_1 https://lnk.invalid/AbC"])
    terms = set(out["0"].tokens)
    assert {"melbourne", "@bob_1", "https://lnk.invalid/abc"} <= terms
    assert not {"in", "on"} & terms
    assert out["0"].sentiment == 2.0


def test_laws_on_feed_texts(spark, data_root):
    posts = corpus.enrich(spark.read.parquet(f"{data_root}/odd/statuses.parquet")
                          .select(F.col("id").cast("string").alias("id"), "text",
                                  F.array().cast("array<string>").alias("tokens"),
                                  F.lit(0.0).alias("sentiment")))
    bad = posts.where(
        (F.size("tokens") != F.size(F.array_distinct("tokens")))
        | F.exists("tokens", lambda t: (t != F.lower(t)) | t.rlike(r"\s"))
        | ~F.col("sentiment").between(0.0, 4.0))
    assert bad.count() == 0
    per_text = posts.groupBy("text").agg(F.count_distinct("tokens", "sentiment").alias("n"))
    assert per_text.where(F.col("n") > 1).count() == 0
    empty = posts.where(F.col("text").isNull() | (F.trim("text") == ""))
    assert empty.where((F.size("tokens") > 0) | (F.col("sentiment") != 0.0)).count() == 0


def test_sentences_concatenate_to_text(spark, data_root):
    st = spark.read.parquet(f"{data_root}/odd/statuses.parquet").where(F.col("text").isNotNull())
    joined = st.select("text", F.array_join(tx.sentences(F.col("text")), "").alias("s"))
    ws = r"[ \t\n\r\f]"
    diff = joined.where(F.regexp_replace("text", ws, "") != F.regexp_replace("s", ws, ""))
    assert diff.count() == 0


@pytest.mark.parametrize("text,expected", [
    ("Sad day. Fun day.", 1.0),                     # equal length: the first wins
    ("Fun \U0001F600\U0001F600. Sad day.", 3.0),     # emoji count two UTF-16 units
    ("not good", 1.0),                              # negation flips polarity
    ("", 0.0),
])
def test_longest_sentence_class(spark, text, expected):
    assert _enrich(spark, [text])["0"].sentiment == expected


def test_enrich_appends_without_dedup_against_stored(spark):
    df = spark.createDataFrame([("1", "Rain rain", ["rain"], 3.0)],
                               "id string, text string, tokens array<string>, sentiment double")
    once = corpus.enrich(df)
    twice = corpus.enrich(once).first()
    assert twice.tokens == ["rain", "rain", "rain"]
    assert twice.sentiment == 2.0


def test_tokens_keep_urls_mentions_hashtags_and_contractions(spark):
    df = spark.createDataFrame([("don't stop #MondayMood @me_2 https://lnk.invalid/abc &amp; x",)],
                               "s string")
    assert df.select(tx.tokens(F.col("s"))).first()[0] == [
        "don't", "stop", "#MondayMood", "@me_2", "https://lnk.invalid/abc", "x"]


def test_pos_tag_laws(spark, data_root):
    from geomood.functions.lexicon import PENN_TAGS
    from geomood.plans.status_reports import corpus_pos_tags
    tags = corpus_pos_tags(spark, f"{data_root}/odd")
    assert tags.where(~F.col("tag").isin(*PENN_TAGS)).count() == 0
    special = tags.where(F.col("token").rlike("^(https?://|@)"))
    assert special.where(~F.col("tag").isin("NN", "NNP")).count() == 0
    closed = tags.where(F.lower("token").isin("the", "a", "in", "on", "at"))
    assert closed.where(~F.col("tag").isin("DT", "IN")).count() == 0


def test_typographic_apostrophe_reads_as_a_plain_one(spark):
    texts = ["I don't love it. She's happy.", "I don’t love it. She’s happy."]
    posts = spark.createDataFrame([(t, [], None) for t in texts], "text string, tokens array<string>, sentiment double")
    plain, curly = corpus.enrich(posts).collect()
    assert (plain.tokens, plain.sentiment) == (curly.tokens, curly.sentiment)
