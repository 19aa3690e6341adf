"""Words of a text as 64-bit hashes, for tasks that work on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


#: Rows whose results are held at once.
SLICE = 500


class Remembered(dict):
    """Results of ``work`` for words, remembered while the words keep coming.

    At most twice ``limit`` results are held: when the newer half is full, the
    older half goes.
    """

    def __init__(self, work: Callable, limit: int = 1 << 17) -> None:
        super().__init__()
        self.work, self.limit, self.older = work, limit, {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.work(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


class WordHashes(Remembered):
    """The 64-bit hash of each word."""

    def __init__(self) -> None:
        super().__init__(xxh3_64_intdigest)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words; none if there are fewer words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for i in range(1, width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += hashes[i : i + count]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def texts(batch: pa.RecordBatch, column: int = 1) -> Iterator[str]:
    """The texts of a batch one by one, a null text as an empty one."""
    for value in batch.column(column):
        yield value.as_py() or ""


def id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the two columns an operator reads, so that no other column can clash with its results."""
    return docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))


def per_text(schema: str, start: Callable[[], Callable[[str], tuple]]) -> Callable[[Column | str], Column]:
    """A column function that gives a struct of ``schema`` for each text.

    ``start`` runs once in every task and returns the function for one text,
    so that this function can remember words over a whole task. A null text
    counts as an empty one. The result is computed once per row, whatever
    filters and selections follow.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = start()
        for texts in batches:
            # few rows at a time, since the results may be as long as the texts
            for i in range(0, len(texts), SLICE):
                yield pd.DataFrame([one(text or "") for text in texts[i : i + SLICE]], columns=names, dtype=object)

    return measure.asNondeterministic()
