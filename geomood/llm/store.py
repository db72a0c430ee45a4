"""Intermediate tables that outlive lost executors, and files sent to every task."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from geomood.session import checkpoint_root
from geomood.sources.files import delete_created

MAX_VOCABULARY_BYTES = 64 << 20

_shipped: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Send this package to the executors once, so that a session needs no set-up for it."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder, name = os.path.split(package)
        archive = os.path.join(tempfile.mkdtemp(prefix="run-"), name)
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", folder, name))
        _shipped.add(application)


class Scratch:
    """Parquet tables in the shared checkpoint folder, written once and read many times.

    ``keep`` writes a DataFrame and returns it read back, which cuts its
    lineage.  ``drop`` removes tables that this object wrote and ignores others.  A session
    without a checkpoint folder (a local run) gets a new temporary one.
    """

    def __init__(self, spark: SparkSession):
        root = checkpoint_root(spark)
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            spark.sparkContext.setCheckpointDir(root)
        self.spark = spark
        self.root = f"{root.rstrip('/')}/tables-{uuid.uuid4().hex}"
        self.count = 0
        self.kept: dict[int, tuple[DataFrame, str]] = {}

    def path(self) -> str:
        """A new folder name below this object's own folder."""
        self.count += 1
        return f"{self.root}/{self.count}"

    def keep(self, df: DataFrame) -> DataFrame:
        path = self.path()
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.kept[id(kept)] = kept, path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            if id(table) in self.kept:
                delete_created(self.spark, self.kept.pop(id(table))[1])


def send_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's bytes, so that executors need no copy of the file."""
    ship_code(spark)
    with open(path, "rb") as file:
        data = file.read(MAX_VOCABULARY_BYTES + 1)
    if len(data) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return spark.sparkContext.broadcast(data)
