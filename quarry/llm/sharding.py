"""Spread rows over a fixed number of shards so that adding a shard moves few of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans import table_path

SHARDS = 24


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The jump consistent hash of 64-bit keys: a shard from 0 to ``shards`` - 1 for each.

    Going from n to n + 1 shards, a key either stays or moves to the new
    shard, and the share that moves is 1 / (n + 1).
    """
    state = keys.astype(np.uint64)
    shard = np.full(len(state), -1, np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(shards: int, *keys: Column) -> Column:
    """The shard of a row, from its keys and the number of shards alone. A null key counts as a value."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(*keys))


def number_slots(rows: DataFrame, order_by: list[str], shard: str = "shard", slot: str = "slot", cells: int | None = None) -> DataFrame:
    """Number the rows of each shard without gaps from 0.

    A shard may hold far more rows than one task can sort, so each is cut into
    ``cells`` (by default the session's shuffle partitions) by a hash of
    ``order_by``. A cell's rows are sorted by ``order_by`` and start where the
    cells before it end. Rows equal in ``order_by`` get neighbouring slots in
    any order.
    """
    spark = rows.sparkSession
    cells = cells or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_cell", F.pmod(F.hash(*order_by), F.lit(cells)))
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "_cell").agg(F.count("*").alias("_n")).select(shard, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_cell").orderBy(*order_by)) - 1
    return rows.withColumn("_place", place).join(starts, [shard, "_cell"]).withColumn(slot, F.col("_start") + F.col("_place")).drop("_cell", "_start", "_place")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 24, its slot there, and its shard if there were one more.

    A null text has no bytes. The columns that only describe the document are
    its size (text bytes plus 8 for the id) and the CRC-32 of its text.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(SHARDS, docs.doc_id).alias("shard"),
        shard_of(SHARDS + 1, docs.doc_id).alias("grown_shard"),
    )
    return number_slots(rows, ["doc_id", "text_crc32"]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
