"""End-to-end batch jobs with their side effects.

* ``run_archive_job``: view dump lines -> enriched posts -> dictionary folder,
  post feature table and the number of rows handed to the writer.
* ``run_georeference_job``: weather CSV rows + station list -> typed,
  geo-referenced observations stored as a day-partitioned table.
* ``export_view``: statuses -> time-ordered JSON view rows.

The enriched posts are persisted because three outputs read them, and the
parsed lines while rejects are written too; if an executor is lost its share
is recomputed from the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geomood import schemas
from geomood.operators import corpus, views, weather as wx
from geomood.operators.features import posts_to_features
from geomood.plans.archive import one_post_per_id
from geomood.sources.feature_table import FeatureTable
from geomood.sources.sinks import write_text_overwrite


@dataclass
class ArchiveResult:
    rows_written: int
    rejects: DataFrame


def post_table(spark: SparkSession, root: str) -> FeatureTable:
    """The post feature table stored under ``root``, keyed by ``fid``."""
    return FeatureTable(spark, root, schemas.POST_FEATURE)


def weather_table(spark: SparkSession, root: str) -> FeatureTable:
    """The geo-referenced weather table stored under ``root``, keyed by station and day."""
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("station_id", T.StringType()), T.StructField("date", T.StringType()),
        T.StructField("day", T.DateType()), T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()), T.StructField("location", T.StringType()),
        T.StructField("max_temperature", T.DoubleType()), T.StructField("rainfall", T.DoubleType()),
        T.StructField("max_wind_speed", T.DoubleType()), T.StructField("mslp", T.DoubleType())])
    return FeatureTable(spark, root, schema, keys=("station_id", "day"))


def run_archive_job(spark: SparkSession, lines: DataFrame, dictionary_path: str,
                    table_root: str, rejects_path: str | None = None,
                    overwrite: bool = False) -> ArchiveResult:
    """Enrich dump lines into the post feature table.

    Invalid lines are set aside with their first failing test (written to
    ``rejects_path`` when given).  The dictionary folder is replaced with
    this run's distinct terms.  One feature row per post id (earliest time,
    then smallest text) is appended to the table, created if missing;
    stored rows are not updated.  Returns the number of valid rows handed
    to the writer, counted before the one-row-per-id step.
    """
    parsed = views.parse_dump_lines(lines)
    if rejects_path:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    rejects = (parsed.where(F.col("_reason").isNotNull())
               .select("dump", "line_no", "line", F.col("_reason").alias("reason")))
    enriched = (corpus.enrich(views.posts_from_parsed(parsed))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if rejects_path:
            rejects.write.mode("overwrite").parquet(rejects_path)
            rejects = spark.read.schema(rejects.schema).parquet(rejects_path)
        write_text_overwrite(corpus.dictionary(enriched), dictionary_path)
        counted = Observation("archive_rows")
        observed = enriched.observe(counted, F.count(F.lit(1)).alias("rows"))
        table = post_table(spark, table_root)
        table.save(posts_to_features(one_post_per_id(observed)), overwrite=overwrite)
        rows = int(counted.get["rows"])
    finally:
        enriched.unpersist()
        if rejects_path:
            parsed.unpersist()
    return ArchiveResult(rows_written=rows, rejects=rejects)


def run_georeference_job(spark: SparkSession, weather: DataFrame, stations: DataFrame,
                         table_root: str, rejects_path: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Store geo-referenced observations keyed by station and day; return rejects."""
    rejects = wx.weather_rejects(weather, stations)
    if rejects_path:
        rejects.write.mode("overwrite").parquet(rejects_path)
    weather_table(spark, table_root).save(wx.georeference(weather, stations), overwrite=overwrite)
    return rejects


def run_georeference_job_from_csv(spark: SparkSession, weather_csv: str, stations_csv: str,
                                  table_root: str, rejects_path: str | None = None,
                                  overwrite: bool = False) -> DataFrame:
    """The geo-referencing job over CSV exports read with their fixed schemas."""
    from geomood.sources.raw import read_station_csv_text, read_weather_csv_text
    return run_georeference_job(spark, read_weather_csv_text(spark, weather_csv),
                                read_station_csv_text(spark, stations_csv), table_root,
                                rejects_path=rejects_path, overwrite=overwrite)


def export_view(statuses: DataFrame, path: str) -> DataFrame:
    """Write the time-keyed view rows in ascending time order, one JSON object per line.

    A global sort range-partitions the rows, so reading the part files in
    name order gives the rows in ``seq`` order.  Returns the numbered rows.
    """
    rows = views.view_by_timestamp(statuses)
    doc = F.to_json(F.struct("id", "key", "value"))
    rows.orderBy("seq").select(doc.alias("json")).write.mode("overwrite").text(path)
    return rows


def export_lines(df: DataFrame, column: str, path: str) -> None:
    """Replace ``path`` with one line per row of a text column (JSON exports use this)."""
    write_text_overwrite(df, path, column)
