"""Score texts with a context tree over their bytes.

Each byte is eight binary decisions, and each decision is predicted from the
bytes before it, also those of the words before. At every depth of context a
Krichevsky-Trofimov estimate counts the decisions seen there; context-tree
weighting mixes the depths by how well each one explains the training text.
Texts are dealt into chunks of bounded size, which look up each of their
contexts once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, texts
from quarry.plans import table_path
from quarry.sources.tables import materialize

DEPTH = 4
#: Stands for the end of a text; no word holds it.
END = b"\n"
#: Words that every task knows by heart, the most frequent ones; all others are looked up by a join.
FREQUENT = 1 << 16
#: The same for contexts with the byte after them.
FREQUENT_GRAMS = 1 << 18
FLUSH_WORDS = 1 << 18
#: A chunk is full at so many bytes; each text counts as ROW_BYTES more than it has.
CHUNK_BYTES = 1 << 24
ROW_BYTES = 64
#: How many bytes are turned into contexts at once.
PORTION = 1 << 20


def most_frequent(counts: DataFrame, limit: int) -> Column:
    """The condition that holds for at most ``limit`` rows of ``counts``, those with the largest ``n``.

    The cut lies between two classes of counts, so that no rows are sorted or
    sent anywhere to find it. Rows that were never counted stay out.
    """
    size = F.floor(F.log2("n") * 16)
    classes = counts.where("n > 0").groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()  # at most 16 * 63 rows
    kept = [row["size"] for row, total in zip(classes, accumulate(row["count"] for row in classes), strict=True) if total <= limit]
    return (F.col("n") > 0) & (size >= kept[-1]) if kept else F.lit(False)


def running_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with each text as the bytes to predict, and the chunk it is dealt to.

    These bytes are the words in lower case, a space after each, and the end.
    Texts of a chunk follow each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            runs, chunks = [], []
            for text in texts(batch, 2):
                runs.append(b" ".join([*text.encode().translate(LOWER).split(), END]))
                chunks.append(first + size // CHUNK_BYTES)
                size += len(runs[-1]) + ROW_BYTES
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(runs, pa.binary()), pa.array(chunks, pa.int64())], ["doc_id", "held_out", "text", "chunk"])

    key_type = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.select("doc_id", "held_out", "text").mapInArrow(run, f"doc_id {key_type}, held_out boolean, text binary, chunk long")
    return runs.withColumn("row", F.monotonically_increasing_id())


def word_counts(runs: DataFrame) -> DataFrame:
    """How often each word of ``runs`` (held_out, text) stands in training texts; 0 for words only held-out texts have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            held.difference_update(seen)
            words, counts = [*seen, *held], [*seen.values(), *[0] * len(held)]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])

        seen, held = Counter(), set()
        for batch in batches:
            for held_out, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                (held if held_out else seen).update(text.as_py().split(b" "))
                if len(seen) + len(held) > FLUSH_WORDS:
                    yield flush()
                    seen, held = Counter(), set()
        yield flush()

    return runs.select("held_out", "text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Portion(NamedTuple):
    """Some of the bytes to predict: the places of the texts they are from, how many are from each, and the grams.

    A gram is DEPTH bytes of context and the byte itself as one number.
    """

    owners: list[int]
    sizes: np.ndarray
    grams: np.ndarray


def portions(runs: Iterable[bytes]) -> Iterator[Portion]:
    """All bytes of ``runs`` to predict; spaces stand before the first one of each text."""
    owners, parts, size = [], [], 0
    for owner, run in enumerate(runs):
        data = b" " * DEPTH + run
        for start in range(0, len(run), PORTION):
            owners.append(owner)
            parts.append(data[start : start + PORTION + DEPTH])
            size += len(parts[-1])
            if size >= PORTION:
                yield _portion(owners, parts)
                owners, parts, size = [], [], 0
    if parts:
        yield _portion(owners, parts)


def _portion(owners: list[int], parts: list[bytes]) -> Portion:
    data = np.frombuffer(b"".join(parts), np.uint8)
    grams = np.zeros(len(data), np.int64)
    for back in range(DEPTH + 1):
        grams[back:] |= data[: len(data) - back].astype(np.int64) << (8 * back)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    predicted = np.ones(len(data), bool)
    predicted[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
    return Portion(owners, sizes - DEPTH, grams[predicted])


def chunk_grams(runs: DataFrame) -> DataFrame:
    """The grams of each chunk of ``runs`` and how often they stand in its training texts, counted per Arrow batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (chunk, held_out), rows in batch.to_pandas().groupby(["chunk", "held_out"]):
                found = [np.unique(portion.grams, return_counts=True) for portion in portions(rows["text"])]
                grams, at = np.unique(np.concatenate([names for names, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([times for _, times in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), chunk)), pa.array(grams), pa.array(n * (not held_out))], ["chunk", "gram", "n"])

    return runs.select("chunk", "held_out", "text").mapInArrow(count, "chunk long, gram long, n long")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series after eight steps up."""
    steps = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - steps


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability that the Krichevsky-Trofimov estimator gives to this many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


def weighted(own: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """Half of a node's own estimate and half of what the deeper contexts give, as logs."""
    return np.logaddexp(own, deeper) - np.log(2)


class Level(NamedTuple):
    """The decisions at one depth: per byte and bit the node, and per node counts and log probabilities."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    own: np.ndarray
    mixed: np.ndarray


def _decisions(grams: np.ndarray, depth: int) -> np.ndarray:
    """The node of each of a byte's eight decisions: its context of ``depth`` bytes and the bits before it."""
    byte = grams[:, None] & 255
    bit = np.arange(8)
    before = (1 << bit) | (byte >> (8 - bit))
    return (((grams >> 8) & ((1 << (8 * depth)) - 1))[:, None] << 8) | before


def levels(grams: np.ndarray, counts: np.ndarray, top: int) -> list[Level]:
    """The levels from DEPTH up to ``top`` of the trees that ``grams`` make up."""
    bits = ((grams[:, None] >> (7 - np.arange(8))) & 1).ravel().astype(bool)
    times, found = np.repeat(counts, 8).astype(float), []
    for depth in range(DEPTH, top - 1, -1):
        names, first, node = np.unique(_decisions(grams, depth).ravel(), return_index=True, return_inverse=True)
        zeros, ones = (np.bincount(node[side], times[side], len(names)) for side in (~bits, bits))
        own = mixed = estimate(zeros, ones)
        if found:
            below = found[-1]
            _, at = np.unique(below.node, return_index=True)
            mixed = weighted(own, np.bincount(node[at], below.mixed, len(names)))
        found.append(Level(node, zeros, ones, own, mixed))
    return found


def _rates(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def _shallow_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """The decisions with two bytes of context, for all grams that share these bytes."""
    grams = rows["gram"].to_numpy()
    level = levels(grams, rows["n"].to_numpy(), 2)[-1]
    names = np.unique(_decisions(grams, 2))
    return pd.DataFrame({"node": names & 0xFFFF, "zeros": level.zeros, "ones": level.ones, "mixed": level.mixed})


class TopLevels(NamedTuple):
    """For contexts of one and no byte: each decision's rate of ones, and how much it counts against deeper ones."""

    rates: tuple[np.ndarray, np.ndarray]
    shares: tuple[np.ndarray, np.ndarray]


def _top_levels(rows: list) -> TopLevels:
    """From one row per node with one byte of context (at most 2^16): node, zeros, ones, deeper log probability."""
    table = np.zeros((1 << 16, 3))
    for node, *values in rows:
        table[node] = values
    zeros, ones, deeper = table.T
    own = estimate(zeros, ones)
    mixed = weighted(own, deeper)
    zeros0, ones0, deeper0 = (x.reshape(256, 256).sum(0) for x in (zeros, ones, mixed))
    own0 = estimate(zeros0, ones0)
    shares = tuple(np.exp(a - np.log(2) - b) for a, b in ((own, mixed), (own0, weighted(own0, deeper0))))
    return TopLevels((_rates(zeros, ones), _rates(zeros0, ones0)), shares)


def _gram_scores(rows: pd.DataFrame, top: TopLevels) -> pd.DataFrame:
    """The log10 probability of each gram's last byte after the others."""
    grams = rows["gram"].to_numpy()
    rate = None
    for level in levels(grams, rows["n"].to_numpy(), 2):
        own = _rates(level.zeros, level.ones)[level.node]
        share = np.exp(level.own - np.log(2) - level.mixed)[level.node]
        rate = own if rate is None else share * own + (1 - share) * rate
    for depth, rates, shares in zip((1, 0), top.rates, top.shares, strict=True):
        node = _decisions(grams, depth).ravel()
        rate = shares[node] * rates[node] + (1 - shares[node]) * rate
    bits = ((grams[:, None] >> (7 - np.arange(8))) & 1).ravel().astype(bool)
    return pd.DataFrame({"gram": grams, "n": rows["n"], "score": np.log10(np.where(bits, rate, 1 - rate)).reshape(-1, 8).sum(1)})


def gram_scores(uses: DataFrame) -> DataFrame:
    """The total ``n`` of each gram of ``uses`` (gram, n) and its log10 probability under the tree that these make.

    Contexts are dealt by their last two bytes, so that a task never holds more
    than 2^24 of them, however large the corpus is.
    """
    spark = uses.sparkSession
    grams = materialize(spark, uses.groupBy("gram").agg(F.sum("n").alias("n")), "contexts")
    nearby = grams.groupBy(F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF)))
    shallow = nearby.applyInPandas(_shallow_rows, "node long, zeros double, ones double, mixed double")
    top = spark.sparkContext.broadcast(_top_levels(shallow.groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("mixed")).collect()))
    return materialize(spark, nearby.applyInPandas(lambda rows: _gram_scores(rows, top.value), "gram long, n long, score double"), "context-scores")


def run_scores(runs: list[bytes], grams: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The sum over each text's bytes, from the scores of all their grams; a gram may be listed more than once."""
    grams, first = np.unique(grams, return_index=True)
    index, scores, total = pd.Index(grams), scores[first], np.zeros(len(runs))
    for owners, sizes, found in portions(runs):
        np.add.at(total, owners, np.add.reduceat(scores[index.get_indexer(found)], np.cumsum(sizes) - sizes))
    return total


class Frequent(dict):
    """The place of each frequent word, -1 for others."""

    def __missing__(self, word: bytes) -> int:
        return -1


def score_texts(docs: DataFrame, frequent: int = FREQUENT, frequent_grams: int = FREQUENT_GRAMS) -> DataFrame:
    """Scores of ``docs`` (doc_id, held_out, text) learned from the rows that are not held out.

    Words are compared without regard to ASCII case. ``base_score`` is that of
    single words with one added to each count, ``score`` that of the context
    tree; both are log10 probabilities of the whole text and its end.
    ``bits_per_byte`` is the tree's code length for each byte of that. A null
    text is empty. Repeated rows are scored, and learned from, each time. Columns:
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte.
    """
    spark = docs.sparkSession
    runs = materialize(spark, running_texts(docs), "texts")
    counts = materialize(spark, word_counts(runs), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    top = counts.where(most_frequent(counts, frequent)).collect()
    shared = spark.sparkContext.broadcast((Frequent({bytes(row.word): i for i, row in enumerate(top)}), np.array([(row.n > 0, np.log10((row.n + 1) / (tokens + distinct + 1))) for row in top]).reshape(-1, 2)))
    uses = materialize(spark, chunk_grams(runs), "chunk-contexts")
    grams = gram_scores(uses)
    often = most_frequent(grams, frequent_grams)
    common = grams.where(often).select("gram", "score")
    known_grams = spark.sparkContext.broadcast(np.array(common.collect(), "i8,f8"))
    # nearly every chunk holds the frequent grams, so only the others are looked up by a join
    rare = uses.select("chunk", "gram").join(F.broadcast(common.select("gram")), "gram", "left_anti")
    found = rare.join(grams.where(~often).select("gram", "score"), "gram")

    def look_up(chunk: pa.Table, known: pa.Table) -> pa.Table:
        """A row with a text's score and the sum over its frequent words, and one for each other word."""
        places, values = shared.value
        out: list[tuple] = []
        texts = chunk["text"].to_pylist()
        common = known_grams.value
        scores = run_scores(texts, np.concatenate([common["f0"], known["gram"].to_numpy()]), np.concatenate([common["f1"], known["score"].to_numpy()])).tolist()
        for row, key, held_out, text, score in zip(*(chunk[name].to_pylist() for name in ("row", "doc_id", "held_out")), texts, scores, strict=True):
            words = text.split(b" ")
            at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
            seen, base = values[at[at >= 0]].sum(0).tolist()
            # no word holds a space, so this row finds no partner and lands anywhere
            out.append((row, b" %d" % row, 1, key, held_out, len(words), int(seen), base, score, -score * np.log2(10) / len(text)))
            rest = Counter([words[i] for i in np.flatnonzero(at < 0)])
            out += [(row, word, times, *[None] * 7) for word, times in rest.items()]
        kinds = [pa.int64(), pa.binary(), pa.int64(), chunk["doc_id"].type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)

    key_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, word binary, times long, doc_id {key_type}, held_out boolean, n_tokens long, known long, base double, score double, bits_per_byte double"
    names = [field.split()[0] for field in schema.split(", ")]
    rows = runs.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(look_up, schema)
    rows = rows.join(counts, "word", "left")
    times = F.when(F.col("n_tokens").isNull(), F.col("times"))
    return rows.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", F.when(F.col("n") > 0, times), F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum(F.coalesce("base", times * F.log10((F.col("n") + 1) / F.lit(tokens + distinct + 1)))).alias("base_score"),
        F.sum("score").alias("score"),
        F.max("bits_per_byte").alias("bits_per_byte"),
    ).drop("row")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; about one in seven, chosen by a checksum of the id, is held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"))
