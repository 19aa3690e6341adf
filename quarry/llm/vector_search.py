"""Nearest neighbours by inner product through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then sorted into a
leaf. A query walks the tree best bin first: it always opens the node whose
centre is nearest, and the first leaves it reaches are searched. How many
leaves that takes for the wanted recall is measured against an exact
search for some of the queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans import table_path
from quarry.sources.tables import materialize

#: Vectors that the tree is fitted on, and queries that the number of leaves is measured with, at most.
SAMPLE, TRIALS = 20_000, 200
BRANCHES, LEAF_ROWS = 8, 256
RECALL = 0.97
#: Blocks that the vectors are cut into, and bytes of a block at most; beyond these there are more blocks.
BLOCKS, BLOCK_BYTES = 24, 1 << 26
#: Queries, vectors and pairs that a task compares at once, and vectors that it takes through the tree at once.
QUERIES, PIECE, PAIRS, WALKS = 2048, 1024, 1 << 16, 256


class Tree(NamedTuple):
    """Centres of all nodes but the root; the children of each node; and the leaf number of nodes without any."""

    centres: np.ndarray
    children: dict[int, np.ndarray]
    leaf: dict[int, int]


def _k_means(rows: np.ndarray, k: int, random: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """The cluster of each row."""
    centres = rows[random.choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        near = (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        centres = np.stack([rows[near == i].mean(0) if (near == i).any() else centres[i] for i in range(k)])
    return near


def fit_tree(sample: np.ndarray, leaf_rows: int, seed: int = 3) -> Tree:
    """Split the sample into clusters, and these again, until they have at most ``leaf_rows`` rows or cannot be split."""
    random, centres, children, leaf = np.random.default_rng(seed), [], {}, {}
    work = [(-1, sample)]
    while work:
        node, rows = work.pop()
        clusters = _k_means(rows, BRANCHES, random) if len(rows) > max(leaf_rows, BRANCHES) else np.zeros(len(rows), int)
        names = np.unique(clusters)
        if len(names) < 2 and node >= 0:
            leaf[node] = len(leaf)
            continue
        children[node] = np.arange(len(centres), len(centres) + len(names))
        parts = [rows[clusters == name] for name in names]
        centres += [part.mean(0) for part in parts]
        work += zip(children[node].tolist(), parts, strict=True)
    return Tree(np.array(centres), children, leaf)


def leaves_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf of each row: at each node the child whose centre is nearest."""
    closeness = rows @ tree.centres.T - (tree.centres**2).sum(1) / 2
    node = np.full(len(rows), -1)
    while True:
        inner = [name for name in np.unique(node) if name in tree.children]
        if not inner:
            return np.array([tree.leaf[name] for name in node.tolist()], np.int64)
        for name in inner:
            here, options = np.flatnonzero(node == name), tree.children[name]
            node[here] = options[closeness[np.ix_(here, options)].argmax(1)]


def paths(tree: Tree) -> np.ndarray:
    """For each depth from the top, the node on the way to each leaf; -1 below the leaf."""
    ways, work = {}, [(-1, ())]
    while work:
        node, way = work.pop()
        if node in tree.leaf:
            ways[tree.leaf[node]] = way
        else:
            work += [(child, (*way, child)) for child in tree.children[node].tolist()]
    depth = max(map(len, ways.values()))
    return np.array([(*ways[leaf], *[-1] * (depth - len(ways[leaf]))) for leaf in range(len(ways))]).T


def best_bins(tree: Tree, ways: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The leaves in the order in which each query's walk reaches them, the most promising ones first.

    A walk that always opens the nearest node known so far reaches the leaf
    first whose way, from where it parts from another's, has the nearer
    farthest node. Sorting by the farthest node of the way's end, for longer
    and longer ends, gives that order.
    """
    nearness = np.hstack([queries @ tree.centres.T, np.full((len(queries), 1), np.inf)])
    farthest = np.full((len(queries), ways.shape[1]), np.inf)
    order = np.tile(np.arange(ways.shape[1]), (len(queries), 1))
    for nodes in ways[::-1]:
        farthest = np.minimum(farthest, nearness[:, nodes])
        order = np.take_along_axis(order, np.argsort(-np.take_along_axis(farthest, order, 1), 1, kind="stable"), 1)
    return order


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query, not counting the row of the same id; ties go to smaller ids."""
    found = []
    for at in range(0, len(queries), 256):
        products = queries[at : at + 256] @ rows.T
        products[query_ids[at : at + 256, None] == row_ids] = -np.inf
        if products.shape[1] > k:
            # products of a matrix may differ in the last digits for equal vectors, so near misses are kept for now
            least = np.partition(products, -k, 1)[:, [-k]]
            least = np.where(np.isfinite(least), least - 1e-9 * np.maximum(1, np.abs(least)), -np.inf)
        else:
            least = -np.inf
        query, row = np.nonzero((products >= least) & (products > -np.inf))
        query += at
        score = np.einsum("ij,ij->i", queries[query], rows[row])
        order = np.lexsort((row_ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        # the place of each row among those of its query
        place = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((query_ids[query[place < k]], row_ids[row[place < k]], score[place < k]))
    columns = ("query_id", "vec_id", "score")
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found, strict=True)), strict=True)) if found else {name: [] for name in columns})


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (vec_id, vector) with an id and a finite vector that is not zero, all of the most common length."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    kind = vectors.select(vectors[vector_column]).schema[0].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = vectors.select(vectors[id_column].cast("long").alias("vec_id"), vectors[vector_column].cast(kind).alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite)
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (common[0] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


class Block:
    """Vectors of neighbouring leaves, held by one task while queries pass by.

    Of equal vectors only those that can be among the ``k`` nearest are kept.
    """

    def __init__(self, ids: np.ndarray, leaves: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.k = k
        _, same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
        order = np.lexsort((ids, same, leaves))
        ids, leaves, same = ids[order], leaves[order], same[order]
        new = np.r_[True, (np.diff(same) != 0) | (np.diff(leaves) != 0)]
        new_id = new | np.r_[True, np.diff(ids) != 0]
        place, number = np.arange(len(ids)), np.cumsum(new_id)
        # one id more than k, since a query does not find its own; an id may be there several times
        copy = place - np.maximum.accumulate(np.where(new_id, place, 0))
        few = (number - np.maximum.accumulate(np.where(new, number, 0)) <= k) & (copy < k)
        self.ids, self.leaves, self.vectors = ids[few], leaves[few], vectors[order[few]]
        starts = np.flatnonzero(np.r_[True, np.diff(self.leaves) != 0])
        ends = np.r_[starts[1:], len(self.ids)]
        self.pieces = [(at, min(at + PIECE, end)) for start, end in zip(starts.tolist(), ends.tolist(), strict=True) for at in range(start, end, PIECE)]

    def search(self, queries: np.ndarray, query_ids: np.ndarray, visits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row id and score of the ``k`` nearest rows in the leaves that each query visits (queries by leaves)."""
        k = self.k
        least = np.full(len(queries), -np.inf)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        waiting, count = [], 0
        for start, end in self.pieces:
            who = np.flatnonzero(visits[:, self.leaves[start]])
            if not len(who):
                continue
            products = queries[who] @ self.vectors[start:end].T
            fresh = np.flatnonzero(np.isneginf(least[who]))
            if len(fresh) and end - start > k:
                seen = np.where(query_ids[who[fresh], None] == self.ids[start:end], -np.inf, products[fresh])
                least[who[fresh]] = _below(np.partition(seen, -k, 1)[:, -k])
            query, row = np.nonzero(products >= least[who, None])
            query, row = who[query], row + start
            other = query_ids[query] != self.ids[row]
            waiting.append((query[other], row[other]))
            count += len(query)
            if count > 2 * k * len(queries):
                best, waiting, count = self._merge(best, waiting, queries), [], 0
                full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
                least[full] = _below(best[2][np.searchsorted(best[0], full, "right") - 1])
        query, row, score = self._merge(best, waiting, queries)
        return query_ids[query], self.ids[row], score

    def _merge(self, best: tuple, waiting: list, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest of the best so far and the waiting pairs, by query and nearest first."""
        if not waiting:
            return best
        query, row = map(np.concatenate, zip(*waiting, strict=True))
        # products of a matrix may differ in the last digits for equal vectors, so each score is computed alone
        parts = [np.einsum("ij,ij->i", queries[query[i : i + PAIRS]], self.vectors[row[i : i + PAIRS]]) for i in range(0, len(query), PAIRS)]
        query, row, score = np.r_[best[0], query], np.r_[best[1], row], np.concatenate([best[2], *parts])
        order = np.lexsort((self.ids[row], -score, query))
        query = query[order]
        near = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query[near], row[order[near]], score[order[near]]


def _below(score: np.ndarray) -> np.ndarray:
    """A little less than ``score``, so that rounding loses no equal one."""
    return np.where(np.isfinite(score), score - 1e-9 * np.maximum(1, np.abs(score)), -np.inf)


def _search_top(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: str, k: int = 20, recall: float = RECALL, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row that fulfils ``is_query`` (SQL over vec_id) its ``k`` nearest other rows by inner product.

    Columns: query_id, rank (from 1), vec_id, score. Vectors that are null, all
    zero, of an unusual length, or hold null or non-finite numbers take no part,
    nor do rows without an id. Rows that repeat an id are candidates each time,
    but not for a query of that id. Other columns play no part.
    """
    spark = vectors.sparkSession
    rows = materialize(spark, usable(vectors, id_column, vector_column), "usable-vectors")
    count = rows.count()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not count:
        return empty
    kind = rows.schema["vector"].dataType.simpleString()
    # only little more than the sample is sorted, so that not every task sends that many rows
    chosen = rows.where(F.xxhash64("vec_id") < 2**64 * SAMPLE * 5 // (count * 4) - 2**63) if count > 2 * SAMPLE else rows
    sample = chosen.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect() or rows.limit(SAMPLE).select("vector").collect()
    sample = np.array([row[0] for row in sample], float)
    tree = fit_tree(sample, max(16, LEAF_ROWS * len(sample) // count))
    shared = spark.sparkContext.broadcast((tree, paths(tree)))

    def sort_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, WALKS):
                part = batch.slice(at, WALKS)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(leaves_of(shared.value[0], _matrix(part.column(1))))], ["vec_id", "vector", "leaf"])

    rows = materialize(spark, rows.mapInArrow(sort_in, f"vec_id long, vector {kind}, leaf long"), "sorted-vectors")
    sizes = np.zeros(len(tree.leaf), np.int64)
    for leaf, n in rows.groupBy("leaf").count().collect():  # no more leaves than rows in the sample
        sizes[leaf] = n
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    # the leaves in which an exact search finds the neighbours of some queries
    trials = queries.orderBy(F.xxhash64("query_id", F.lit(1)), "query_id").limit(TRIALS).collect()
    if not trials:
        return empty
    trial_ids, trial_rows = np.array([x.query_id for x in trials]), np.array([x.query for x in trials], float)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0).to_numpy()
                found = nearest(trial_rows, trial_ids, _matrix(batch.column(1)), ids, k)
                leaves = pd.DataFrame({"vec_id": ids, "leaf": batch.column(2).to_numpy()}).drop_duplicates("vec_id")
                yield pa.RecordBatch.from_pandas(found.merge(leaves, on="vec_id"), preserve_index=False)

    truth = _search_top(rows.mapInArrow(exact, "query_id long, vec_id long, score double, leaf long"), k).select("query_id", "leaf").collect()
    bins = dict(zip(trial_ids.tolist(), best_bins(tree, shared.value[1], trial_rows).argsort(1), strict=True))
    needed = np.sort([bins[row.query_id][row.leaf] + 1 for row in truth] or [1])
    visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])

    # Leaf after leaf, the vectors are cut into blocks of equal size. A query goes once to each block
    # with leaves it visits, so neither its copies nor its results grow with the number of leaves.
    before = np.cumsum(sizes) - sizes
    most = max(1, BLOCK_BYTES // (8 * sample.shape[1]))
    size = min(most, -(-count // BLOCKS))
    blocks = -(-count // size)
    first, last = before // size, (before + np.maximum(sizes, 1) - 1) // size
    spans = [np.flatnonzero((first <= block) & (block <= last) & (sizes > 0)) for block in range(blocks)]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ways = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, WALKS):
                part = batch.slice(at, WALKS)
                order = best_bins(tree, ways, _matrix(part.column(1)))
                seen = np.cumsum(sizes[order], 1) - sizes[order]
                visited = np.zeros(order.shape, bool)
                np.put_along_axis(visited, order, (np.arange(order.shape[1]) < visits) | (seen <= k), 1)
                for block, leaves in enumerate(spans):
                    here = visited[:, leaves]
                    who = np.flatnonzero(here.any(1))
                    if len(who):
                        bits = pa.array([row.tobytes() for row in np.packbits(here[who], axis=1)], pa.binary())
                        asked = part.take(pa.array(who))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(who), block)), *asked.columns, pa.array(np.zeros(len(who), np.int64)), bits], names)

    names = ["block", "vec_id", "vector", "leaf", "visits"]
    probes = queries.mapInArrow(probe, f"block long, vec_id long, vector {kind}, leaf long, visits binary")
    starts = spark.createDataFrame(list(zip(range(len(sizes)), before.tolist(), sizes.tolist(), strict=True)), "leaf long, before long, size long")
    place = F.col("before") + F.pmod(F.xxhash64("vec_id"), "size")
    dealt = rows.join(F.broadcast(starts), "leaf").select(F.floor(place / size).alias("block"), "vec_id", "vector", "leaf", F.lit(None).cast("binary").alias("visits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, block = -1, [], None
        for batch in batches:
            numbers, asked = batch.column(0).to_numpy(), batch.column(4).is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(2 * numbers + asked)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)], strict=True):
                if start == end:
                    continue
                if numbers[start] != number:
                    number, held, block = numbers[start], [], None
                part = batch.slice(start, end - start)
                ids, vectors = part.column(1).to_numpy(), _matrix(part.column(2))
                if not asked[start]:
                    held.append((ids, part.column(3).to_numpy(), vectors))
                    continue
                if held:
                    block, held = Block(*map(np.concatenate, zip(*held, strict=True)), k), []
                if block is None:
                    continue
                leaves = spans[number]
                bits = np.frombuffer(b"".join(part.column(4).to_pylist()), np.uint8).reshape(len(ids), -1)
                visited = np.zeros((len(ids), len(sizes)), bool)
                visited[:, leaves] = np.unpackbits(bits, axis=1, count=len(leaves))
                for at in range(0, len(ids), QUERIES):
                    found = block.search(vectors[at : at + QUERIES], ids[at : at + QUERIES], visited[at : at + QUERIES])
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    # in each block its vectors come first, then the queries
    met = dealt.unionByName(probes).repartition(4 * blocks, "block").sortWithinPartitions("block", F.col("visits").isNotNull())
    found = met.mapInArrow(compare, "query_id long, vec_id long, score double")
    return _search_top(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return search(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id % 20 = 0")
