"""A corpus pipeline: from raw documents to training sequences.

``run(spark, data_dir)`` applies the stages to the stored table ``documents``.
Each stage gets the documents that the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack, packing_groups, token_pieces, word_vocabulary
from quarry.llm.quality import judge
from quarry.llm.secret_scan import redacted
from quarry.plans import table_path
from quarry.sources.tables import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and read like the ones labelled good."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judge(docs, labels, column="_quality").where("_quality.kept").drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of nearly equal ones."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(materialize(spark, copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret in their texts."""
    clean = docs.withColumn("text", redacted(docs["text"]))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents in pieces, with their places in training sequences.

    A null text is an empty one, and rows that repeat are packed each time.
    Only the lengths are packed together; the ids join their places afterwards.
    """
    pieces = token_pieces(docs, word_vocabulary()).withColumn("_piece", F.monotonically_increasing_id())
    pieces = materialize(spark, pieces, "pieces")
    places = pack(pieces.drop("ids"), packing_groups(docs.count()))
    return places.join(pieces.select("_piece", "ids"), "_piece").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences; what each stage but the last returns is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
