"""Keep documents that read like trusted text: counted rules and an n-gram likelihood ratio."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import WordHashes, per_text, shingles, texts
from quarry.plans import table_path

BUCKETS = 1 << 16
TRUSTED_LIMIT = 20_000
#: How many n-grams per bucket in use are added to the trusted ones.
PRIOR = 2.0
#: Mean log-likelihood ratio per n-gram, in nats, below which a document is rejected.
THRESHOLD = -0.25
WINDOW = 8
SPACES = b" \t\n\r\x0b\f"
SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def _features(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each word and of each pair of neighbouring words."""
    return (np.concatenate([hashes, shingles(hashes, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_LIMIT) -> list[int]:
    """At most ``limit`` ids of documents labelled good and not toxic, always the same for the same labels."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return [row[0] for row in good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect()]


def fit_ratio(docs: DataFrame, trusted: list[int]) -> np.ndarray:
    """The log ratio of each bucket's probability in trusted text to that in all text.

    Both are multinomials over hashed words and word pairs. ``PRIOR`` n-grams
    for each bucket in use are added to the trusted ones, shared out as in all
    text. So rare n-grams say little, and what they say does not depend on how
    much raw text there is. The raw counts cover all of ``docs`` (doc_id, text); the trusted
    ones cover those whose ids are in the bounded list ``trusted``.
    Without any trusted text every ratio is 0.
    """
    spark = docs.sparkSession
    chosen = spark.sparkContext.broadcast(frozenset(trusted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            found: list[list[np.ndarray]] = [[], []]
            for key, text in zip(batch.column(0).to_pylist(), texts(batch), strict=True):
                found[key in chosen.value].append(_features(hashes.of(text.encode().split())))
            for row, parts in enumerate(found):
                if parts:
                    totals[row] += np.bincount(np.concatenate(parts), minlength=BUCKETS)
        (seen,) = np.nonzero(totals.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals.sum(0)[seen]), pa.array(totals[1][seen])], ["bucket", "everywhere", "trusted"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "bucket long, everywhere long, trusted long")
    rows = counts.groupBy("bucket").agg(F.sum("everywhere"), F.sum("trusted")).collect()  # at most BUCKETS rows
    everywhere, good = np.zeros((2, BUCKETS))
    for bucket, *counts in rows:
        everywhere[bucket], good[bucket] = counts
    if not good.any():
        return np.zeros(BUCKETS)
    raw = everywhere / everywhere.sum()
    added = PRIOR * np.count_nonzero(everywhere)
    mixed = (good + added * raw) / (good.sum() + added)
    return np.log(np.divide(mixed, raw, out=np.ones(BUCKETS), where=raw > 0))


def _repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in windows of WINDOW words that occur at least twice."""
    windows = shingles(hashes, WINDOW)
    if len(windows) < 2:
        return 0
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(hashes) + 1, np.int64)
    (starts,) = np.nonzero(times[place] > 1)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(spark: SparkSession, ratio: np.ndarray):
    """A column function that counts a text's words, symbols and repeats, and scores it by ``ratio``."""
    shared = spark.sparkContext.broadcast(ratio)

    def start():
        hashes, weights = WordHashes(), shared.value

        def one(text: str) -> tuple:
            data = text.encode()
            words = hashes.of(data.split())
            lines = [line for line in data.split(b"\n") if line and not line.isspace()]
            features = _features(words)
            return (
                len(words),
                len(text) - (len(data) - len(data.translate(None, SPACES))),
                len(data) - len(data.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)),
                _repeated_words(words),
                float(weights[features].mean()) if len(features) else 0.0,
            )

        return one

    return per_text(MEASURES, start)


def failed_rules(words: Column, repeated: Column) -> Column:
    """Too short, or more than 30 percent of the words in repeated passages."""
    return (words < 20) | (100 * repeated > 30 * words)


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, column: str = "quality") -> DataFrame:
    """``docs`` with a struct ``column``: the counts, the score, ``base_failed`` and ``kept``.

    A document is kept if it passes the rules and its mean log-likelihood
    ratio reaches ``threshold``. Null and empty texts have no words and fail.
    A row counts as often as it is there; its other columns play no part.
    """
    ratio = fit_ratio(docs, trusted_ids(labels))
    judged = docs.withColumn(column, measure(docs.sparkSession, ratio)(docs["text"]))
    failed = failed_rules(F.col(column)["n_words"], F.col(column)["n_repeat_words"])
    return judged.withColumn(column, F.col(column).withField("base_failed", failed).withField("kept", ~failed & (F.col(column)["score"] >= threshold)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' counts, the score and the verdict for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judge(docs, labels).select("doc_id", "quality.*")
