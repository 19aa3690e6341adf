"""Line tables: one row per line of a delimited text file.

A line table has the columns ``file_name``, ``line_no`` (1-based within the
file) and ``line``. It can be read from Parquet, where it is stored as such, or
built from raw text files with :func:`read_text_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import materialize

LINE_COLUMNS = ("file_name", "line_no", "line")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table, pruned to its three columns."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files as a line table, numbering lines within each file.

    Lines end at ``\\n`` only, so a trailing carriage return stays in the line.
    Large files are split across tasks: each split numbers its own lines from
    the order the reader returns them, and a small table of per-split line
    counts (one row per split, a few per GB) turns those into file-wide
    numbers. That table is written first, so Spark knows its size and sends it
    to the lines instead of shuffling them. If the cluster's parallelism
    changes in between, files may be split differently; the read then fails
    rather than give wrong numbers.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    # splits are keyed by full path: files of the same name in different folders stay apart
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("lines")
    )
    splits = materialize(spark, splits, "line-splits")
    in_file = Window.partitionBy("file_path").orderBy("block_start")
    splits = splits.withColumn(
        "lines_before", F.coalesce(F.sum("lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    same_task = F.shiftright("row_id", 33) == F.shiftright("first_row_id", 33)
    number = F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1
    checked = F.when(same_task, number).otherwise(F.raise_error(F.lit("files were split differently while they were read")).cast("bigint"))
    return raw.join(splits, ["file_path", "block_start"], "left").select("file_name", checked.alias("line_no"), "line")


def body_lines(lines: DataFrame, drop_empty: bool = True) -> DataFrame:
    """Drop line 1 of every file (whatever it holds) and, optionally, empty lines."""
    kept = lines.filter(F.col("line_no") != 1)
    if drop_empty:
        kept = kept.filter(F.col("line") != "")
    return kept


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write one text line per row of column ``line`` to a new folder.

    An existing folder is refused, never replaced, as a report job should.
    """
    lines.select("line").write.mode("errorifexists").text(path)
