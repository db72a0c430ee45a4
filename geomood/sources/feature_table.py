"""Point-feature tables stored as day-partitioned Parquet under a list of live folders.

Layout under the table folder::

    <root>/load=<name>/day=<yyyy-mm-dd>/part-*.parquet
    <root>/_commits/<n>.json

Every write adds a ``load`` folder and then a commit file that lists, for
each day, the folders that hold its rows.  The highest commit is the table.
Data files never change and a commit file is created only if no other writer
has taken its number, so readers see the rows before or after a write, never
a mix, and a write costs only the days that it changes.  Folders that no
commit lists any more stay on disk until an operator removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomood.operators.features import merge_rows, one_row_per_key
from geomood.sources import files

NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWrite(RuntimeError):
    """Another writer committed first; the table holds its rows and none of this write."""


@dataclass
class Commit:
    """Folders of every day, below the table folder; ``unique`` if each key is known to have one row."""

    number: int = -1
    days: dict[str, list[str]] = field(default_factory=dict)
    unique: bool = False


@dataclass
class FeatureTable:
    spark: SparkSession
    root: str
    schema: T.StructType
    keys: tuple[str, ...] = ("fid",)
    partition: str = "day"

    # ---- commits ------------------------------------------------------------
    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number}.json"

    def current(self) -> Commit | None:
        """The latest commit, or None when the table does not exist."""
        names = (name.removesuffix(".json") for name in files.list_files(self.spark, f"{self.root}/_commits"))
        numbers = [int(name) for name in names if name.isdigit()]
        if not numbers:
            return None
        stored = json.loads(files.read_text(self.spark, self._commit_path(max(numbers))))
        return Commit(max(numbers), stored["days"], stored["unique"])

    def exists(self) -> bool:
        return self.current() is not None

    def _commit(self, base: Commit | None, days: dict[str, list[str]], unique: bool) -> None:
        number = base.number + 1 if base else 0
        text = json.dumps({"days": days, "unique": unique}, indent=1, sort_keys=True)
        if not files.create_text(self.spark, self._commit_path(number), text):
            raise ConcurrentWrite(f"commit {number} of {self.root} was taken by another writer")

    # ---- reads --------------------------------------------------------------
    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        found = (self.spark.read.schema(self.schema).option("basePath", self.root)
                 .parquet(*[f"{self.root}/{folder}" for folder in folders]))
        return found.select(*[f.name for f in self.schema.fields])

    def lookup(self) -> DataFrame | None:
        """The table's rows, or None when the table does not exist."""
        commit = self.current()
        return None if commit is None else self._rows([f for held in commit.days.values() for f in held])

    def read(self) -> DataFrame:
        df = self.lookup()
        if df is None:
            raise FileNotFoundError(f"no feature table at {self.root}")
        return df

    def read_days(self, first, last) -> DataFrame:
        """Rows of days ``first`` to ``last``; only those day folders are read."""
        return self.read().where(F.col(self.partition).between(F.lit(first), F.lit(last)))

    # ---- writes -------------------------------------------------------------
    def _write(self, rows: DataFrame) -> tuple[str, dict[str, list[str]]]:
        """Write a load folder, grouped by day (adaptive execution splits a hot day); its day folders."""
        load = f"load=w{uuid.uuid4().hex}"
        laid_out = rows.select(*[f.name for f in self.schema.fields]).hint("rebalance", self.partition)
        laid_out.write.partitionBy(self.partition).parquet(f"{self.root}/{load}")
        folders = files.list_dirs(self.spark, f"{self.root}/{load}")
        return load, {f.partition("=")[2]: [f"{load}/{f}"] for f in folders if "=" in f}

    def _change(self, base: Commit | None, rows: DataFrame, kept: dict[str, list[str]], unique: bool) -> None:
        """Commit ``rows`` besides the ``kept`` folders, or leave no trace if another writer was first."""
        load, days = self._write(rows)
        try:
            self._commit(base, {day: kept.get(day, []) + days.get(day, []) for day in {*kept, *days}}, unique)
        except ConcurrentWrite:
            files.delete_created(self.spark, f"{self.root}/{load}")
            raise

    def create_if_missing(self) -> bool:
        """Create an empty table; return True when it had to be created."""
        if self.exists():
            return False
        try:
            self._commit(None, {}, True)
        except ConcurrentWrite:
            return False
        return True

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the table's contents in one step."""
        self._change(self.current(), rows, {}, False)

    def append(self, rows: DataFrame) -> None:
        """Add rows; stored rows never change, even under an existing key.

        Rows can be added to whatever another writer has made of the table, so
        losing a commit number only means taking the next one.
        """
        _, days = self._write(rows)
        while True:
            base = self.current() or Commit()
            held = {day: base.days.get(day, []) + days.get(day, []) for day in {*base.days, *days}}
            try:
                return self._commit(base, held, base.unique and not days)
            except ConcurrentWrite:
                continue

    def save(self, rows: DataFrame, overwrite: bool = False) -> None:
        """Load mode of the jobs: replace when ``overwrite``, else create-if-missing and append."""
        if overwrite:
            self.replace(rows)
        else:
            self.append(rows)

    def upsert(self, new: DataFrame) -> None:
        """Merge rows (one per key) so every key has exactly one row, new rows winning.

        Only the days that change are written; a day that loses its last row
        is no longer listed.  The search for repeated keys is skipped while
        the table is known to have none.  Running the same merge twice leaves
        the same rows.  Raises ``ConcurrentWrite`` if the table changed meanwhile.
        """
        base = self.current() or Commit(unique=True)
        stored = self._rows([f for held in base.days.values() for f in held])
        rows, days = merge_rows(stored, new, list(self.keys), self.partition, unique=base.unique)
        changed = {NULL_DAY if r[0] is None else str(r[0]) for r in days.collect()}
        self._change(base, rows, {day: held for day, held in base.days.items() if day not in changed}, True)

    def compact(self) -> None:
        """Rewrite the table with one row per key (deterministic survivor)."""
        base = self.current()
        if base is None:
            raise FileNotFoundError(f"no feature table at {self.root}")
        stored = self._rows([f for held in base.days.values() for f in held])
        self._change(base, one_row_per_key(stored, list(self.keys)), {}, True)
