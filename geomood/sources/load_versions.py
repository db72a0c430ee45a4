"""Feature tables whose every load is a version that stays readable.

Layout under the folder::

    <root>/posts/load=<n>/part-*.parquet    the rows that load n brought
    <root>/loads/load=<n>/part-*.parquet    its table name and load mode

A version is the loads it is made of, so no stored row is copied or changed
by later loads.  A load exists once it is listed under ``loads``, which is
written last; running the same loads again replaces just their own folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

_LOADS = "load bigint, table_name string, overwrite boolean"

POST_TABLE_VERSIONS_SQL = """
WITH brought AS (SELECT load, count(DISTINCT fid) AS n FROM loaded_posts GROUP BY load),
made AS (
    SELECT table_name, load, coalesce(overwrite, false) AS overwrite, coalesce(n, 0) AS n,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY load) AS INTEGER) AS version
    FROM post_loads LEFT JOIN brought USING (load))
SELECT v.table_name, v.version, v.load, CAST(sum(p.n) AS BIGINT) AS rows
FROM made v JOIN made p ON p.table_name = v.table_name AND p.version <= v.version
 AND p.version >= coalesce((SELECT max(o.version) FROM made o
                            WHERE o.table_name = v.table_name AND o.overwrite AND o.version <= v.version), 0)
GROUP BY ALL
"""


@dataclass
class LoadVersions:
    spark: SparkSession
    root: str
    schema: T.StructType
    key: str = "fid"

    def store(self, loads: DataFrame, rows: DataFrame) -> None:
        """Store each of ``loads`` (load, table_name, overwrite) with its ``rows``.

        Loads are applied in ascending order and must come after those stored
        for the same table.  A key repeated within a load is stored once, and
        rows of a load that isn't listed are ignored.
        """
        columns = [f.name for f in self.schema.fields if f.name != self.key]
        listed = loads.select("load", "table_name", "overwrite")
        once = (rows.join(listed.select("load"), "load", "left_semi")
                .groupBy("load", self.key).agg(F.min(F.struct(*columns)).alias("row"))
                .select("load", self.key, "row.*"))
        for part, name in ((once.hint("rebalance", "load"), "posts"), (listed.coalesce(1), "loads")):
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load").parquet(f"{self.root}/{name}"))

    def _posts(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("load", T.LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/posts")

    def _made(self) -> DataFrame:
        """Each load with its version and ``base``, the first load that the version holds."""
        order = Window.partitionBy("table_name").orderBy("load")
        loads = self.spark.read.schema(_LOADS).parquet(f"{self.root}/loads")
        return (loads.withColumn("version", F.row_number().over(order))
                .withColumn("base", F.coalesce(F.max(F.when(F.col("overwrite"), F.col("load"))).over(order),
                                               F.min("load").over(order))))

    def versions(self) -> DataFrame:
        """Every stored version: table_name, version, load, rows."""
        brought = self._posts().groupBy("load").agg(F.count(F.lit(1)).alias("n"))
        held = Window.partitionBy("table_name", "base").orderBy("load")
        return (self._made().join(brought, "load", "left")
                .select("table_name", "version", "load", F.sum(F.coalesce("n", F.lit(0))).over(held).alias("rows")))

    def read(self, table_name: str, version: int) -> DataFrame:
        """The rows of one version; only the folders of its loads are read."""
        made = self._made().where(F.col("table_name") == table_name)
        last = made.where(F.col("version") == version).select(F.col("base").alias("first"), F.col("load").alias("last"))
        held = made.join(last, F.col("load").between(F.col("first"), F.col("last"))).select("load")
        return self._posts().join(held, "load", "left_semi").select(*self.schema.names)
