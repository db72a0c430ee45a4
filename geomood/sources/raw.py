"""Readers for the raw input formats, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomood import schemas
from geomood.functions.times import parse_day
from geomood.functions.geo import trimmed_double
from geomood.operators.weather import measure


def read_view_dumps(spark: SparkSession, path: str) -> DataFrame:
    """View dump files as ``(dump, line_no, line)``, envelope lines included.

    Files are read as text and split like any large input; each line knows
    its file and the start of its split from the ``_metadata`` column.  A
    split's rows have consecutive row ids, so a line's number is its row id
    less the split's first one, plus the lines of the file's earlier splits:
    exact 0-based positions with two numbers for each split, and no line is
    sorted.  Dumps of one name in different folders are numbered apart.
    Lines end at LF, CRLF or CR; the terminator is not kept.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_name").alias("dump"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_order"),
                   F.col("value").alias("line")))
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_order").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block",
                            (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (raw.join(offsets, ["_file", "_block"])
            .select("dump", (F.col("_offset") + F.col("_order")).cast("long").alias("line_no"), "line"))


def read_status_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stored raw statuses from JSON lines with the fixed status schema.

    Extra keys are ignored; 64-bit ids are read as integers, never through
    a double.
    """
    return (spark.read.schema(schemas.STATUS)
            .option("mode", "PERMISSIVE")
            .option("timestampFormat", schemas.JSON_TIMESTAMP_READ)
            .json(path))


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """22-column daily weather CSV with its quoted header, typed by name.

    Every column is read as text against the declared header order, then
    numbers are converted (``Calm`` = 0.0, empty = null) and ``day`` is
    parsed from the unpadded date.
    """
    raw = read_weather_csv_text(spark, path)
    typed = []
    for name, _ in schemas.WEATHER_CSV_HEADERS:
        if name in schemas.WEATHER_TEXT_COLUMNS:
            typed.append(F.col(name))
        else:
            typed.append(measure(name).alias(name))
        if name == "date":
            typed.append(parse_day("date").alias("day"))
    return raw.select(*typed)


def read_weather_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The weather CSV with every column kept as text, for the geo-referencing job.

    Nothing is inferred.  A file whose header differs from the declared one
    raises, so values never land under the wrong name.
    """
    header = T.StructType([T.StructField(title, T.StringType()) for _, title in schemas.WEATHER_CSV_HEADERS])
    return (spark.read.schema(header)
            .option("header", "true").option("enforceSchema", "false")
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path).toDF(*[name for name, _ in schemas.WEATHER_CSV_HEADERS]))


def read_station_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The station CSV with ids, names and coordinates kept as text; raises on another header."""
    return (spark.read.schema(schemas.STATION_CSV_RAW).option("header", "true").option("enforceSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Station list ``id,name,lat,lon``; ids stay text, coordinates trimmed."""
    raw = read_station_csv_text(spark, path)
    return raw.select("id", "name", trimmed_double("lat").alias("lat"),
                      trimmed_double("lon").alias("lon"))


def write_status_archive(statuses: DataFrame, path: str) -> None:
    """Store raw statuses as JSON lines that ``read_status_archive`` reads back exactly."""
    (statuses.write.mode("overwrite")
     .option("timestampFormat", schemas.JSON_TIMESTAMP_WRITE).json(path))
