"""Group documents whose word shingles are nearly the same.

MinHash signatures are cut into bands, and documents that share a band are
candidates. A candidate pair is compared batch by batch of its signatures and
given up as soon as it is improbable enough that the pair is similar; what is
left is confirmed on the full shingle sets.

Documents with equal sets are one class from the start. Each other document is
first compared with the one it shares most bands with. These candidate links,
whether confirmed or not, make up families. Inside a family, tasks compare
blocks of documents and report only links that join groups; between families,
the pairs that share a band are compared one by one. So a large group of near
copies, and the documents just below the similarity asked for around it, give
few rows, and every pair that shares a band is decided.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quarry.llm.components import connected_components
from quarry.llm.words import LOWER, SLICE, WordHashes, id_and_text, shingles, texts
from quarry.plans import table_path
from quarry.sources.tables import materialize

BANDS, ROWS = 28, 5
#: Signatures compared before the probability is looked at again.
BATCH = 20
#: The probability of being similar below which a pair is given up.
MISS = 1e-6
#: Documents of a family that a task compares with as many others.
BLOCK = 500
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of a text, sorted. A text with fewer words is one shingle, one without words has none."""
    return np.unique(shingles(words, min(width, len(words)))) if len(words) else np.empty(0, np.uint64)


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    least = np.full(len(_MULTIPLIERS), 2**64 - 1, np.uint64)
    for i in range(0, len(items), 1024):
        np.minimum(least, (items[i : i + 1024, None] * _MULTIPLIERS).min(0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    hashes = WordHashes()
    for batch in (batch.slice(i, SLICE) for batch in batches for i in range(0, batch.num_rows, SLICE)):
        yield batch, [shingle_set(hashes.of(text.encode().translate(LOWER).split()), width) for text in texts(batch)]


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a digest of the set and the signature of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, width):
            columns = [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([xxh3_128_digest(x.tobytes()) for x in sets]), pa.array([signature(x).tobytes() for x in sets])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signature"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """The shingle set of each document as binary 64-bit integers in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, width):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in sets], pa.binary())], ["doc_id", "items"])

    return docs.mapInArrow(run, "doc_id long, items binary")


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """The fewest equal signatures of ``compared`` with which a pair is similar with at least probability ``miss``.

    Each similarity is taken as equally likely beforehand. Afterwards, that of
    ``similarity`` or more has the probability that a binomial draw of one
    more than ``compared`` gives no more than the matches seen.
    """
    total = 0.0
    for matches in range(compared + 1):
        total += math.comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        if total >= miss:
            return matches
    return compared


def similar_places(a: np.ndarray, b: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """The rows of two signature tables that stay probable after every batch, given as (signatures, least matches)."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for end, least in steps:
        matches += (a[alive, end - BATCH : end] == b[alive, end - BATCH : end]).sum(1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def batches_of(percent: int, miss: float = MISS) -> list[tuple[int, int]]:
    """How many matches a pair needs after each batch of signatures."""
    return [(end, least_matches(end, percent / 100, miss)) for end in range(BATCH, BANDS * ROWS + 1, BATCH)]


def _table(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), "<u4").reshape(len(signatures), -1)


def enough_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def confirmed(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets overlap by at least ``percent`` of their union."""
    spark = pairs.sparkSession

    def side(table: DataFrame, column: str, name: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), F.col(column).alias(f"{column}_{name}"))

    steps = batches_of(percent)

    @F.pandas_udf("boolean")
    def likely_pair(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(np.isin(np.arange(len(left)), similar_places(_table(left), _table(right), steps)))

    compared = pairs.join(side(signatures, "signature", "a"), "a").join(side(signatures, "signature", "b"), "b")
    likely = compared.where(likely_pair("signature_a", "signature_b")).select("a", "b")
    likely = materialize(spark, likely, "likely-pairs")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialize(spark, full_sets(docs.join(wanted, "doc_id", "left_semi"), width), "shingle-sets")

    @F.pandas_udf("boolean")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([enough_overlap(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in zip(left, right, strict=True)], dtype=bool)

    full = likely.join(side(sets, "items", "a"), "a").join(side(sets, "items", "b"), "b")
    return materialize(spark, full.where(overlap("items_a", "items_b")).select("a", "b"), "confirmed-pairs")


def _join_groups(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between groups in one block of a family; pairs that are joined already are not compared."""
    rows = rows.sort_values("doc_id", ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in rows["items"]]
    table, size = _table(rows["signature"]), rows["n_shingles"].to_numpy()
    group, half = rows["component"].to_numpy().copy(), rows["half"].to_numpy()
    steps, found, one_part = batches_of(percent), [], (half == half[0]).all()
    for at in range(len(rows)):
        near = np.flatnonzero((group != group[at]) & (100 * np.minimum(size, size[at]) >= percent * np.maximum(size, size[at])))
        near = near[(near > at) & (one_part | (half[near] != half[at]))]
        for other in near[similar_places(np.broadcast_to(table[at], (len(near), table.shape[1])), table[near], steps)]:
            if group[other] != group[at] and enough_overlap(sets[at], sets[other], percent):
                found.append((rows["doc_id"][other], rows["doc_id"][at]))
                group[group == group[other]] = group[at]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def links_in_families(members: DataFrame, signatures: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join groups among ``members`` (doc_id, family, component), found in blocks of BLOCK documents."""
    spark = members.sparkSession
    sizes = members.groupBy("family").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    sizes = materialize(spark, sizes.select("family", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")), "family-sizes")
    members = materialize(spark, members.join(sizes, "family"), "family-members")
    sets = full_sets(docs.join(members.select("doc_id"), "doc_id", "left_semi"), width).dropDuplicates(["doc_id"])
    part = F.pmod(F.hash("doc_id"), F.col("parts"))
    rows = members.join(signatures.select("doc_id", "n_shingles", "signature"), "doc_id").join(sets, "doc_id").withColumn("half", part)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = rows.groupBy("family", F.least("half", "other").alias("first"), F.greatest("half", "other").alias("second"))
    return materialize(spark, blocks.applyInPandas(lambda block: _join_groups(block, percent), "a long, b long"), "family-links")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: doc_id, n_shingles, component_id and kept.

    Documents are linked if the intersection of their sets of ``width``-word
    shingles has at least ``percent`` of the union's size. ``component_id`` is
    the smallest id that links reach, and only its document is kept. Words are
    compared without regard to ASCII case. Texts without words, null ones
    included, are linked with nothing. Rows with the same id count as one
    document each time; a row without an id is linked with nothing and kept.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs, id_column, text_column)
    sketch = materialize(spark, sketches(docs, width), "sketches")
    usable = sketch.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(spark, usable.groupBy("digest").agg(F.min("doc_id").alias("first")), "equal-sets")
    chosen = usable.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    size = ROWS * 4
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("signature", i * size + 1, size)) for i in range(BANDS)))
    rows = chosen.select("doc_id", "n_shingles", F.explode(bands).alias("band"))
    crowds = materialize(spark, rows.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"), "crowded-bands")
    rows = materialize(spark, rows.join(crowds, "band"), "crowded-rows")

    # each document with the one it shares most bands with, of those that are the smallest somewhere
    shared = rows.where("doc_id != least").groupBy("doc_id", "least").agg(F.count("*").alias("n"))
    nearest = shared.groupBy("doc_id").agg(F.max(F.struct("n", (-F.col("least")).alias("minus"))).alias("best"))
    nearest = materialize(spark, nearest.select(F.col("doc_id").alias("a"), (-F.col("best.minus")).alias("b")), "nearest-pairs")
    first = confirmed(nearest, chosen, docs, width, percent)
    members = connected_components(nearest).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    members = members.join(connected_components(first).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    members = materialize(spark, members.withColumn("component", F.coalesce("component", "doc_id")), "families")
    second = links_in_families(members, chosen, docs, width, percent)

    # pairs that share a band but not a family; the largest family of a band is only compared with the others
    rows = rows.join(members.select("doc_id", "family"), "doc_id", "left").select("band", "doc_id", "n_shingles", F.coalesce("family", "doc_id").alias("family"))
    largest = rows.groupBy("band", "family").agg(F.count("*").alias("n")).groupBy("band").agg(F.max(F.struct("n", "family")).alias("top"), F.count("*").alias("families"))
    largest = largest.where("families > 1").select("band", F.col("top.family").alias("largest"))
    mixed = materialize(spark, rows.join(materialize(spark, largest, "mixed-bands"), "band"), "mixed-rows")

    def named(name: str) -> list[Column]:
        return [F.col("band"), *(F.col(column).alias(f"{column}_{name}") for column in ("doc_id", "n_shingles", "family", "largest"))]

    others = mixed.where("family != largest").select(named("a")).join(mixed.select(named("b")), "band")
    others = others.where("family_a != family_b and (family_b = largest_b or doc_id_a < doc_id_b)")
    others = others.where(f"100 * least(n_shingles_a, n_shingles_b) >= {percent} * greatest(n_shingles_a, n_shingles_b)")
    others = others.select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")).distinct()
    third = confirmed(others, chosen, docs, width, percent)
    groups = materialize(spark, connected_components(first.unionByName(second).unionByName(third)), "groups")

    found = sketch.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(classes, "digest", "left")
    found = found.join(groups.withColumnRenamed("id", "first"), "first", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), width=4)
