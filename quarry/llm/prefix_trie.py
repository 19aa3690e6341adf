"""The trie of conversations: which beginnings several conversations share.

Every sequence of turns that begins a conversation is a node. A node is known
by a 128-bit digest of its turns. Most nodes belong to one conversation alone,
and a count-min sketch of the digests, which never counts too low, proves this
for nearly all of them. Such nodes are complete as they are; only those that
may be shared are brought together and counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import materialize

#: Rows of the sketch: a node is proved to be single if it is alone in its cell of any row.
SKETCH_ROWS = 4
#: Cells that are counted, merged and sent together.
SLICE = 1 << 16
#: Nodes with more than this share of all rows are looked up by broadcast; there are at most 1,000.
HEAVY_SHARE = 1 / 1000
NODE = ["a", "b"]


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each beginning of each conversation, from the empty one (depth 0) to all its turns.

    ``a`` and ``b`` are the digest of the beginning, ``parent_a`` and
    ``parent_b`` that of the one before it; ``size`` is the length of its last
    text, and ``last`` marks whole conversations.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("part"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    starts = ids.where("conv_id is not null").distinct().select("conv_id", F.lit(0).alias("part"))
    order = Window.partitionBy("conv_id").orderBy("part", F.asc_nulls_first("turn"), "role", "text")
    numbered = starts.unionByName(rows, allowMissingColumns=True).withColumn("depth", F.row_number().over(order) - 1)
    for name, seed in (("a", 1), ("b", 2)):
        turn_hash = F.when(F.col("part") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(seed), "depth", "role", "text"))
        numbered = numbered.withColumn(name, F.bit_xor(turn_hash).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.select(
        "conv_id",
        "depth",
        "a",
        "b",
        F.lag("a").over(order).alias("parent_a"),
        F.lag("b").over(order).alias("parent_b"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"),
        F.lead("depth").over(order).isNull().alias("last"),
    )


class Sketch:
    """A count-min sketch whose cells tell apart none, one and more."""

    def __init__(self, width: int) -> None:
        self.width = width  # a power of two

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The cell of each digest in every row of the sketch."""
        rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
        a, b = a.view(np.uint64), b.view(np.uint64)
        return ((a + rows * b) & np.uint64(self.width - 1)) + rows * np.uint64(self.width)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells of one task's digests, as bits: at least one, and more than one."""
        cells = np.zeros(SKETCH_ROWS * self.width, np.uint8)
        for batch in batches:
            places, counts = np.unique(self.places(*map(np.asarray, batch.columns)), return_counts=True)
            cells[places] = np.minimum(cells[places] + counts, 2)
        for number, part in enumerate(cells.reshape(-1, SLICE)):
            if part.any():
                yield self._slice(number, np.packbits(part > 0), np.packbits(part > 1))

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells of all tasks together."""
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        empty = np.zeros(SLICE // 8, np.uint8)
        for batch in batches:
            for number, *bits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                once, more = (np.frombuffer(value, np.uint8) for value in bits)
                seen_once, seen_more = found.get(number, (empty, empty))
                found[number] = seen_once | once, seen_more | more | (seen_once & once)
        for number, bits in found.items():
            yield self._slice(number, *bits)

    @staticmethod
    def _slice(number: int, once: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "once": [once.tobytes()], "more": [more.tobytes()]})


def mark_single(rows: DataFrame, largest: int = 1 << 26) -> DataFrame:
    """``rows`` with ``single``, true where the digest is proved to occur once, and ``parent_single``.

    The sketch has eight cells a row, but no more than ``largest`` (one bit
    each when sent around); beyond that it proves less, and more rows are left
    to the exact count.
    """
    spark, cells = rows.sparkSession, SLICE * SKETCH_ROWS
    needed = min(8 * rows.count(), largest)
    while cells < needed:
        cells *= 2
    sketch = Sketch(cells // SKETCH_ROWS)
    counted = rows.select(*NODE).mapInArrow(sketch.count, "slice int, once binary, more binary")
    merged = counted.repartition("slice").mapInArrow(sketch.merge, counted.schema)
    bits = np.zeros((cells // SLICE, SLICE // 8), np.uint8)
    for number, more in merged.select("slice", "more").toLocalIterator():
        bits[number] = np.frombuffer(more, np.uint8)
    shared = spark.sparkContext.broadcast(bits.ravel())

    def single(a: pa.Array, b: pa.Array) -> np.ndarray:
        places = sketch.places(*(np.asarray(column.fill_null(0)) for column in (a, b)))
        return ((shared.value[places >> np.uint64(3)] >> (7 - (places & np.uint64(7)))) & 1 == 0).any(0)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [pa.array(single(batch[a], batch[b])) for a, b in (("a", "b"), ("parent_a", "parent_b"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, "single", "parent_single"])

    return rows.mapInArrow(screen, rows.schema.simpleString()[7:-1].replace(":", " ") + ", single boolean, parent_single boolean")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conv_ids that share a digest, comma-joined.

    Ids are joined in ranges first, so that a digest with very many of them is
    hashed from few long pieces, one after the other.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy(*NODE, F.shiftright("conv_id", 16).alias("range")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            out = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if node == (a, b):
                    digest.update(b",")
                else:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield _rows(out)
        if node:
            yield _rows([(*node, digest.hexdigest())])

    def _rows(out: list[tuple[int, int, str]]) -> pa.RecordBatch:
        a, b, digests = zip(*out, strict=True) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], [*NODE, "ends"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return ordered.select(*NODE, "ids").mapInArrow(run, "a long, b long, ends string")


def with_parents(children: DataFrame, nodes: DataFrame, rows: int) -> DataFrame:
    """``children`` with the conv_id of the node before them.

    Few nodes have very many children, so those are sent to the children, and
    the shuffle holds no large group.
    """
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    heavy, on = F.col("n_convs") > max(rows * HEAVY_SHARE, 1), ["parent_a", "parent_b"]
    near = children.join(F.broadcast(parents.where(heavy).drop("n_convs")), on, "left")
    far = near.where("parent_conv_id is null").drop("parent_conv_id").join(parents.where(~heavy).drop("n_convs"), on)
    return near.where("parent_conv_id is not null").unionByName(far)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each node of the trie of ``turns`` (conv_id, turn, role, text), with what lies below it.

    Turns are ordered by ``turn``, null first, and equal ones by role and text;
    a null role or text counts as empty, and rows without a conv_id are left
    out. ``conversations`` may name further conv_ids, which have no turns. Nodes
    are equal if all their roles and texts are. The root is the empty beginning;
    there is none without any conversation.

    Returned per node: conv_id, the smallest member; depth; parent_conv_id;
    n_convs, its members; n_children; n_leaves, nodes without children at or
    below it; saved_tokens, the characters that repeat at or below it when each
    node is stored once; ends_sha256, a digest of the members that end here.

    A conversation is read in order by one task, turn after turn, whatever its length.
    """
    spark = turns.sparkSession
    rows = materialize(spark, mark_single(materialize(spark, beginnings(turns, conversations), "beginnings")), "screened")
    single, open_rows = rows.where("single"), rows.where("not single")
    nodes = open_rows.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.count_if("last").alias("n_ends"),
        *(F.max(name).alias(name) for name in ("depth", "parent_a", "parent_b", "size", "parent_single")),
    )
    nodes = materialize(spark, nodes, "nodes")

    # what each node adds to all nodes above it is booked on its smallest member, and summed from its end to its start
    nothing = F.lit(0).cast("long")
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    added = nodes.select("conv_id", "depth", leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    added = added.where("n_leaves > 0 or saved_tokens > 0").union(single.where("last").select("conv_id", "depth", F.lit(1).cast("long"), nothing))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = open_rows.select("conv_id", "depth", *NODE).unionByName(added, allowMissingColumns=True)
    sums = sums.select(*NODE, *(F.sum(name).over(below).alias(name) for name in ("n_leaves", "saved_tokens"))).where("a is not null and (n_leaves > 0 or saved_tokens > 0)")

    heads = single.where("not parent_single").select("conv_id", "depth", "parent_a", "parent_b", "last")
    inner = nodes.where("depth > 0 and not parent_single")
    children = heads.select("parent_a", "parent_b").union(inner.select("parent_a", "parent_b"))
    parts = [
        sums.select(*NODE, "n_leaves", "saved_tokens"),
        children.select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), F.lit(1).alias("n_children")),
        id_digests(open_rows.where("last").select("conv_id", *NODE)),
    ]
    together = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    together = together.groupBy(*NODE).agg(*(F.coalesce(F.sum(n), nothing).alias(n) for n in ("n_leaves", "saved_tokens", "n_children")), F.max("ends").alias("ends"))
    shared = nodes.join(together, NODE)

    def alone(found: DataFrame) -> DataFrame:
        ends = F.when(F.col("last"), F.col("conv_id").cast("string"))
        return found.select("*", F.lit(1).alias("n_convs"), (~F.col("last")).cast("int").alias("n_children"), F.lit(1).alias("n_leaves"), nothing.alias("saved_tokens"), F.sha2(ends.cast("binary"), 256).alias("ends"))

    def result(found: DataFrame, parent: str) -> DataFrame:
        numbers = [F.col(name).cast("long").alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        ends = F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256")
        return found.select(F.col("conv_id").cast("long"), F.col("depth").cast("long"), F.expr(parent).cast("long").alias("parent_conv_id"), *numbers, ends)

    total = rows.count()
    return (
        result(alone(single.where("parent_single")), "conv_id")
        .union(result(alone(with_parents(heads, nodes, total)), "parent_conv_id"))
        .union(result(with_parents(shared.where("depth > 0 and not parent_single").drop("parent_single"), nodes, total), "parent_conv_id"))
        .union(result(shared.where("depth = 0 or parent_single"), "if(depth = 0, null, conv_id)"))
    )
