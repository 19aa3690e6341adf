"""Micro-batch sinks and runners shared by the streaming jobs."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    """A new folder for one attempt at writing batch ``batch_id``.

    A retried batch writes a second attempt instead of deleting the first;
    readers keep one row per key (or per batch), so a retry adds no duplicate
    to any result.
    """
    from quarry.sources.tables import new_version_name

    return f"{path.rstrip('/')}/batch-{batch_id:012d}/{new_version_name()}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write this batch's rows, tagged with the batch id, to a new attempt folder."""
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(batch_folder(path, batch_id))


def write_batch_once(df: DataFrame, path: str, batch: str) -> None:
    """Write a batch under its name, unless an earlier attempt has done so already."""
    from quarry.sources.tables import write_folder_once

    write_folder_once(df, path, f"batch-{batch}")


def versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch with :func:`write_batch`."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return sink


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a versioned folder, with their batch id."""
    return spark.read.schema(f"{schema}, {BATCH_COL} bigint").option("recursiveFileLookup", True).parquet(path)


def latest_rows(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the newest batch (the final state of an update-mode query)."""
    rows = read_batches(spark, path, schema)
    others = [c for c in rows.columns if c not in set(keys) and c != BATCH_COL]
    newest = F.max(F.struct(F.col(BATCH_COL), *[F.col(c) for c in others])).alias("_n")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in others])


def first_rows(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the oldest batch (when it was first emitted)."""
    rows = read_batches(spark, path, schema)
    others = [c for c in rows.columns if c not in set(keys) and c != BATCH_COL]
    oldest = F.min(F.struct(F.col(BATCH_COL), *[F.col(c) for c in others])).alias("_n")
    return rows.groupBy(*keys).agg(oldest).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in others])


def start(writer, drain: bool = True, interval_ms: int | None = None) -> StreamingQuery:
    """Start a query: drain what is available and stop, or run every ``interval_ms``."""
    if drain:
        writer = writer.trigger(availableNow=True)
    elif interval_ms:
        writer = writer.trigger(processingTime=f"{int(interval_ms)} milliseconds")
    return writer.start()


def finish(query: StreamingQuery, limit_s: float | None = None, poll_s: float = 0.2, stop_when_idle: bool = False) -> None:
    """Wait for a draining query to end, however long it takes.

    A drain-mode query stops by itself once all available input is
    committed. A query with processing-time state timeouts keeps scheduling
    batches without input; pass ``stop_when_idle`` to stop it as soon as no
    input is left and its latest batch read nothing. A caller that cannot wait
    sets ``limit_s``: when it passes, the query is stopped and TimeoutError is
    raised, so partial output is never taken for the whole.
    """
    deadline = None if limit_s is None else time.monotonic() + limit_s
    try:
        while query.isActive:
            progress = query.lastProgress if stop_when_idle else None
            if progress is not None and progress.get("numInputRows", 0) == 0 and not query.status.get("isDataAvailable"):
                break
            if deadline is not None and time.monotonic() >= deadline:
                raise TimeoutError(f"the query was stopped after {limit_s} s, before it had read all input")
            time.sleep(poll_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
