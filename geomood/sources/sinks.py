"""Text sinks.

Write errors are raised, never logged and swallowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geomood.sources import files


def write_text_overwrite(lines: DataFrame, path: str, column: str | None = None) -> None:
    """Replace the folder's contents with text part files, one line per row."""
    col = column or lines.columns[0]
    lines.select(col).write.mode("overwrite").text(path)


def write_text_single_file(lines: DataFrame, path: str, column: str | None = None) -> None:
    """Write every line into exactly one part file; fail if the folder exists.

    The rows are shuffled to one task (``repartition(1)``) rather than
    coalesced, so the upstream work still runs in parallel and only the
    final write is serial.  Use it for small outputs meant for one reader.
    """
    col = column or lines.columns[0]
    spark = lines.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    lines.select(col).repartition(1).write.mode("errorifexists").text(path)
