"""Input tables stored as Parquet, one folder or file per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ["statuses", "dump_lines", "post_features", "stations", "weather_rows", "weather_docs"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))
