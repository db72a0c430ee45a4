"""Clean a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
applies them in order to the documents table and writes every result as
Parquet, which the next stage reads.  All but the last keep the columns of
documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from geomood.llm.contamination import without_benchmark_passages
from geomood.llm.lines import without_repeated_lines
from geomood.llm.near_duplicates import without_near_duplicates
from geomood.llm.piece_codec import encode_pieces
from geomood.llm.quality import keep_good_documents
from geomood.llm.store import Scratch
from geomood.sources.tables import read_table


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal or similar lines."""
    return without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document: doc_id, ids, decoded."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("piece ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    scratch = Scratch(spark)
    docs = read_table(spark, data_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        result = scratch.keep(stage(spark, docs, data_dir))
        if at:
            scratch.drop(docs)
        docs = result
    return docs
