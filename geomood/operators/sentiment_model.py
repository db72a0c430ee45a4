"""A sentiment classifier learnt from stored posts, in place of the fixed word rules.

The model reads only a post's text and terms.  It is an ordinary Spark ML
pipeline, saved and loaded with ``PipelineModel``; ``classify`` makes the
column it reads.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = [0.0, 1.0, 2.0, 3.0, 4.0]
WORD = r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*"


def _features(posts: DataFrame) -> DataFrame:
    """Add the words of the text and the stored terms, marked so that the two stay apart."""
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), 0)
    terms = F.coalesce(F.from_json("tokens", "array<string>"), F.array().cast("array<string>"))
    return posts.withColumn("evidence", F.concat(
        F.transform(words, lambda w: F.concat(F.lit("word "), w)),
        F.transform(F.filter(terms, lambda t: t.isNotNull()), lambda t: F.concat(F.lit("term "), t))))


def learn_sentiment(posts: DataFrame, features: int = 1 << 15, penalty: float = 0.01) -> PipelineModel | None:
    """Fit a classifier to posts in the feature layout whose sentiment is one of the five classes.

    Words are hashed to ``features`` columns, so the model's size is fixed
    whatever the vocabulary.  Returns None when no post has such a class.
    """
    label = F.col("sentiment").try_cast("double")
    labelled = _features(posts).select("evidence", label.alias("label")).where(F.col("label").isin(CLASSES))
    if labelled.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="evidence", outputCol="features", numFeatures=features),
        LogisticRegression(regParam=penalty, maxIter=30, family="multinomial"),
    ]).fit(labelled)


def classify(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """``(fid, sentiment)``: the model's class for every post, from its text and terms alone."""
    evidence = _features(posts.select("fid", "text", "tokens")).select("fid", "evidence")
    return model.transform(evidence).select("fid", F.col("prediction").alias("sentiment"))
