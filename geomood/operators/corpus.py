"""Corpus text analytics: sentences, tokens, tags, lemmas, sentiment, terms.

``enrich`` is the workhorse: a narrow projection that fills in a post's
terms and sentiment class from its text.  The ``corpus_*`` functions expose
the intermediate annotation as tables, one row per sentence, token or
content word, for inspection and for other analyses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomood.functions import text as tx
from geomood.functions.built import once_per_context

ANN = "_annotation"
CLASSES = "_classes"


@once_per_context
def _columns(text_col: str) -> tuple[Column, Column, Column, Column]:
    """Annotation, sentence classes, new lemmas and sentiment columns."""
    return (tx.annotate(F.col(text_col)), tx.sentence_classes(F.col(ANN)),
            tx.content_lemmas(F.col(ANN)), tx.longest_sentence_class(F.col(CLASSES)))


def enrich(posts: DataFrame, text_col: str = "text", tokens_col: str = "tokens",
           sentiment_col: str = "sentiment", partitions: int | None = None) -> DataFrame:
    """Append the distinct content-word lemmas to the tokens and set the sentiment.

    New lemmas are sorted and distinct among themselves, but not checked
    against the tokens already present, so enriching twice repeats them.
    The sentiment is the class of the longest sentence (UTF-16 length, the
    earliest on ties) as a double, overwriting any stored value; a text
    without sentences gets 0.0.  Other columns are untouched.  ``partitions``
    spreads the posts over that many tasks first, for an input that comes in
    too few; by default nothing is shuffled.
    """
    cols = posts.columns
    source = posts.repartition(partitions) if partitions else posts
    annotation, classes, lemmas, sentiment = _columns(text_col)
    annotated = source.withColumn(ANN, annotation)
    scored = annotated.withColumn(CLASSES, classes)
    existing = F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))
    out = scored.withColumns({tokens_col: F.concat(existing, lemmas), sentiment_col: sentiment})
    return out.select(*cols)


def corpus(statuses: DataFrame) -> DataFrame:
    """One entry per distinct (id, text) with non-null text."""
    return statuses.select("id", "text").where(F.col("text").isNotNull()).distinct()


def _annotated(corpus_df: DataFrame) -> DataFrame:
    return corpus_df.select("id", _columns("text")[0].alias(ANN))


def _explode_numbered(df: DataFrame, keep: list[str], array_col: str, pos: str, value: str) -> DataFrame:
    """``posexplode`` that keeps the array expression above any shuffle.

    A plain ``posexplode`` lets the optimizer infer ``size(array) > 0`` and
    push it below the de-duplicating aggregate, which would evaluate the
    annotation twice; the outer form with an explicit filter does not.
    """
    return (df.select(*keep, F.posexplode_outer(array_col).alias(pos, value))
            .where(F.col(value).isNotNull()))


def corpus_sentences(corpus_df: DataFrame) -> DataFrame:
    """``(id, sentence_no, sentence)``, numbered from 1."""
    sents = _explode_numbered(corpus_df.select("id", tx.sentences(F.col("text")).alias("_s")),
                              ["id"], "_s", "pos", "sentence")
    return sents.select("id", (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence")


def _words(corpus_df: DataFrame, content_only: bool = False) -> DataFrame:
    """One row per token with its tag, computed after exploding."""
    sents = _explode_numbered(corpus_df.select("id", tx.sentences(F.col("text")).alias("_s")),
                              ["id"], "_s", "spos", "sentence")
    toks = _explode_numbered(sents.select("id", (F.col("spos") + 1).cast("int").alias("sentence_no"),
                                          tx.tokens(F.col("sentence")).alias("_t")),
                             ["id", "sentence_no"], "_t", "tpos", "token")
    if content_only:
        toks = toks.where(_token_columns()[0])
    return toks.select("id", "sentence_no", (F.col("tpos") + 1).cast("int").alias("token_no"),
                       "token", _token_columns()[1].alias("tag"))


@once_per_context
def _token_columns() -> tuple[Column, Column, Column]:
    """Content test, tag and lemma of a ``token`` at 0-based position ``tpos``."""
    low = tx.look_up_form(F.col("token"))
    return (tx.is_content_token(F.col("token"), low), tx.tag(F.col("token"), low, F.col("tpos")),
            tx.content_lemma(F.col("token"), low))


def corpus_tokens(corpus_df: DataFrame) -> DataFrame:
    """``(id, sentence_no, token_no, token)``, both numbers from 1."""
    sents = corpus_sentences(corpus_df).select("id", "sentence_no",
                                               tx.tokens(F.col("sentence")).alias("_t"))
    toks = _explode_numbered(sents, ["id", "sentence_no"], "_t", "tpos", "token")
    return toks.select("id", "sentence_no", (F.col("tpos") + 1).cast("int").alias("token_no"),
                       "token")


def corpus_pos_tags(corpus_df: DataFrame) -> DataFrame:
    """Every corpus token with its Penn Treebank tag."""
    return _words(corpus_df)


def content_words(corpus_df: DataFrame) -> DataFrame:
    """Tokens whose tag marks a content word."""
    return _words(corpus_df, content_only=True)


def corpus_lemmas(corpus_df: DataFrame) -> DataFrame:
    """Content words with their lower-case lemma."""
    return content_words(corpus_df).select(
        "id", "sentence_no", "token_no", _token_columns()[2].alias("lemma"))


def post_terms(corpus_df: DataFrame) -> DataFrame:
    """Each post's distinct content-word lemmas in code-point order."""
    annotation, _, lemmas, _ = _columns("text")
    return corpus_df.select("id", annotation.alias(ANN)).select("id", lemmas.alias("terms"))


def sentence_sentiment(corpus_df: DataFrame) -> DataFrame:
    """Each corpus sentence with its class 0..4."""
    sents = _explode_numbered(corpus_df.select("id", tx.sentences(F.col("text")).alias("_s")),
                              ["id"], "_s", "spos", "sentence")
    low = F.transform(tx.tokens(F.col("sentence")), tx.look_up_form)
    return sents.select(
        "id", (F.col("spos") + 1).cast("int").alias("sentence_no"), "sentence",
        tx.sentence_class(low).alias("class"))


def post_sentiment(corpus_df: DataFrame) -> DataFrame:
    """Class of each post's longest sentence, with its number of sentences."""
    _, classes, _, sentiment = _columns("text")
    scored = _annotated(corpus_df).select(
        "id", F.size(ANN).cast("int").alias("n_sentences"), classes.alias(CLASSES))
    return scored.select("id", "n_sentences", sentiment.alias("sentiment"))


def score_sentences_with(sentences: DataFrame, model: Callable) -> DataFrame:
    """Class sentences with a caller's model instead of the lexicon.

    ``model`` maps a pandas Series of sentence texts to a Series of integer
    classes 0..4.  It runs in Arrow batches inside the executors, loaded
    once per Python worker, and receives only the ``sentence`` column.
    """
    import pandas as pd

    def score(batches):
        for pdf in batches:
            out = pdf.copy()
            out["class"] = pd.Series(model(pdf["sentence"]), index=pdf.index).astype("int32")
            yield out

    schema = sentences.schema.simpleString()[len("struct<"):-1] + ",class:int"
    return sentences.mapInPandas(score, schema=schema)


def _terms(posts: DataFrame, *keep: str) -> DataFrame:
    """Each element of the tokens; as in ``_explode_numbered``, the outer form annotates a text only once."""
    return (posts.select(*keep, F.posexplode_outer("tokens").alias("_at", "term"))
            .where(F.col("_at").isNotNull()).select(*keep, "term"))


def term_occurrences(posts: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per element of each post's tokens, repeats kept."""
    return _terms(posts, id_col)


def dictionary(posts: DataFrame) -> DataFrame:
    """Distinct terms over all tokens."""
    return _terms(posts).distinct()


def term_total(posts: DataFrame) -> DataFrame:
    """Sum of token counts over all posts."""
    return posts.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("occurrences"))
