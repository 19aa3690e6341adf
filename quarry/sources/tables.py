"""Stored tables that a job replaces and a later job reads by name.

A table is a folder of versions. Replacing it writes a new version folder
``v-<time>-<id>`` next to the old ones and never deletes anything; readers
take the newest version whose write committed (it holds ``_SUCCESS``). A
replacement is therefore atomic for readers, and a job that fails half way
leaves the previous version in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v-"


def new_version_name() -> str:
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError if any of ``paths`` exists, before a job starts its work."""
    for path in paths:
        hpath, fs = _file_system(spark, path)
        if fs.exists(hpath):
            raise FileExistsError(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make sure that the folder ``path`` exists."""
    hpath, fs = _file_system(spark, path)
    fs.mkdirs(hpath)


def write_folder_once(df: DataFrame, parent: str, name: str) -> bool:
    """Write ``df`` as folder ``name`` in ``parent`` unless that exists; true if it was written.

    The rows are written aside first, where readers do not look, and then
    moved in one step, so readers see all of them or none. They are computed in
    any case: a streaming query needs that to save its state.
    """
    spark = df.sparkSession
    target, fs = _file_system(spark, f"{parent.rstrip('/')}/{name}")
    staged = f"{parent.rstrip('/')}/_staged/{new_version_name()}"
    df.write.mode("errorifexists").parquet(staged)
    source, _ = _file_system(spark, staged)
    if fs.exists(target):
        fs.delete(source, True)
        return False
    if not fs.rename(source, target):
        raise OSError(f"could not move {staged} to {name}")
    return True


def table_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed versions of ``table``, oldest first."""
    hpath, fs = _file_system(spark, table)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def read_stored_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the newest committed version; a missing table raises before anything else runs."""
    versions = table_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no stored table at {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/{versions[-1]}")


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Make the rows of ``df`` the table's current version; returns the version folder."""
    target = f"{table.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new scratch folder and read it back.

    Several queries over the result then read only the columns they need and
    push their filters into the scan, instead of recomputing ``df``; the
    written table also cuts the lineage, so a lost executor does not
    recompute it.
    """
    from quarry.session import scratch_path

    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
