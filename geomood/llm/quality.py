"""Text quality from a factorisation machine.

A text's features are its words, hashed into a fixed number of buckets, and
statistics of its structure and size.  The model adds a weight per feature
and an interaction per feature pair, the product of two short vectors.  All
pairs together cost one pass over the features:
sum over pairs of <v_i, v_j> x_i x_j = half of (sum v x)^2 - sum (v x)^2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomood.llm.store import ship_code
from geomood.llm.words import numbered
from geomood.sources.tables import read_table

BUCKETS = 4096
STATISTICS = 14
FACTORS = 8
MAX_TRAINING_ROWS = 6000
ROUNDS = 30


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; an empty text has only the size features."""
    found = numbered(text.lower().split())
    buckets, counts = np.unique((found % np.uint64(BUCKETS)).astype(np.int32), return_counts=True)
    n = max(len(found), 1)
    size = max(len(text), 1)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    capitals, small = kinds[65:91].sum(), kinds[97:123].sum()
    spaces, lines = kinds[32] + kinds[9:14].sum(), kinds[10] + 1
    marks = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    plain = kinds[44] + kinds[46]
    structure = np.array([
        1.0,
        capitals / max(capitals + small, 1),
        (marks - plain) * 4 / size,
        plain * 4 / size,
        kinds[48:58].sum() * 4 / size,
        spaces * 2 / size,
        kinds[128:].sum() / size,
        len(np.unique(found)) / n,
        np.count_nonzero(found[1:] == found[:-1]) / n,
        counts.max(initial=0) / n,
        min(len(text) / n / 20, 2.0),
        np.log1p(len(text)) / 12,
        np.log1p(len(found)) / 10,
        np.log1p(n / lines) / 6])
    where = np.concatenate([buckets, np.arange(BUCKETS, BUCKETS + STATISTICS, dtype=np.int32)])
    return where, np.concatenate([np.sqrt(counts / n), structure]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Weights of single features and vectors for their pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, where: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1 for one text, in time linear in its features."""
        parts = self.vectors[where] * values[:, None]
        pairs = 0.5 * float((parts.sum(0) ** 2 - (parts ** 2).sum(0)).sum())
        margin = self.bias + float(self.weights[where] @ values) + pairs
        return 1 / (1 + float(np.exp(-np.clip(margin, -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7,
          batch: int = 256, rate: float = 0.02, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by mini-batches with Adam steps; both labels get the same total weight."""
    random = np.random.default_rng(seed)
    width = BUCKETS + STATISTICS
    share = float(np.clip(labels.mean(), 0.02, 0.98)) if len(labels) else 0.5
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    table = np.concatenate([np.zeros((width, 1)), random.normal(0, 0.05, (width, FACTORS))], 1)
    table, bias = table.astype(np.float32), 0.0
    mean, spread, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(ROUNDS):
        order = random.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            x = np.zeros((len(chosen), width), np.float32)
            for at, row in enumerate(chosen):
                x[at, rows[row][0]] = rows[row][1]
            vectors, squares = table[:, 1:], x ** 2
            sums = x @ vectors
            margin = bias + x @ table[:, 0] + 0.5 * (sums ** 2 - squares @ vectors ** 2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) * importance[chosen]
            error /= len(chosen)
            slope = np.concatenate([
                (x.T @ error)[:, None],
                x.T @ (error[:, None] * sums) - vectors * (squares.T @ error)[:, None]], 1)
            slope += decay * table
            step += 1
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.999 * spread + 0.001 * slope ** 2
            table -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
            bias -= rate * float(error.sum())
    return FactorisationMachine(bias, table[:, 0].copy(), table[:, 1:].copy())


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents, those with the smallest id hashes.

    ``labels`` has doc_id and quality (0 or 1; null rows are left out).  The
    bound limits what reaches the driver: one sparse feature row a document.
    """
    ship_code(docs.sparkSession)
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))

    def run(batches):
        for batch in batches:
            found = [features(text.as_py() or b"") for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([x.tobytes() for x, _ in found], pa.binary()),
                 pa.array([y.tobytes() for _, y in found], pa.binary())], names=["quality", "at", "value"])

    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(run, "quality int, at binary, value binary").collect())
    rows.sort(key=lambda row: (bytes(row["at"]), bytes(row["value"]), row["quality"]))
    found = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["value"], np.float32)) for r in rows]
    return train(found, np.array([r["quality"] for r in rows], np.float32))


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """Score from 0 to 1 of a text column; null counts as an empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(*features(x.as_py() or b"")) for x in texts], pa.float64())
    return score(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training: a third of ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fitted_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> FactorisationMachine:
    labels = read_table(spark, data_dir, "labels")
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.5)."""
    docs = read_table(spark, data_dir, "documents")
    model = fitted_model(spark, docs, data_dir)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier accepts, with their columns unchanged."""
    model = fitted_model(spark, docs, data_dir)
    return docs.where(quality_score(F.col("text"), model) >= 0.5)
