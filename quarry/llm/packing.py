"""Pack tokenized documents into training sequences by vector best fit.

A sequence has room for tokens, documents and attention cost (the sum of the
squared lengths of what it holds). Each piece goes where it leaves the least
room under all three limits.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarry.llm.words import SLICE, Remembered, id_and_text, texts
from quarry.plans import table_path

TOKENS = 4096
#: Most tokens, documents and attention cost of a sequence; the last two do not bind at these values.
CAPACITIES = (TOKENS, TOKENS, TOKENS**2)
#: How much the free room of each kind counts when a sequence is chosen.
WEIGHTS = (1.0, 0.001, 0.001)
END_OF_DOCUMENT = 1
GROUP_ROWS = 8192


#: How this vocabulary's texts are split, once they are in lower case; the first form is for ASCII text.
SPLIT_ASCII = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class TokenIds:
    """The ids of texts as little-endian 32-bit integers, for a vocabulary that drops white space and case.

    Words recur, and so do their letters without the marks around them, so the
    tokenizer's merges run once for each part while it is remembered.
    """

    def __init__(self, vocabulary: bytes) -> None:
        tokenizer = Tokenizer.from_buffer(vocabulary)
        self.merges = tokenizer.model.tokenize
        self.byte_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.split_ascii, self.split = re.compile(SPLIT_ASCII).findall, regex.compile(SPLIT).findall
        self.parts, self.words = Remembered(self._part), Remembered(self._word)

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() and part.isprintable() else self.byte_letters(part)[0][0]
        return array("I", [token.id for token in self.merges(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        if word.isascii():
            if word.isalpha():
                return self.parts[word.lower()]
            parts = self.split_ascii(word.lower())
        else:  # lower case is taken letter by letter, so a sigma stays the same at the end of a word
            parts = self.split(unicodedata.normalize("NFC", word).replace("\u03a3", "\u03c3").lower())
        return b"".join(map(self.parts.__getitem__, parts))

    def of(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(1)
def _token_ids(vocabulary: bytes) -> TokenIds:
    return TokenIds(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", length: int = TOKENS) -> DataFrame:
    """The token ids of each document, followed by an end mark, in pieces of at most ``length``.

    ``vocabulary`` is the path of a tokenizer's JSON file on the driver. Only
    the last piece of a document may be shorter. A null or empty text is just
    its end mark. Columns: doc_id, piece (from 0), start, length, ids (binary,
    little-endian 32-bit).
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _token_ids(shared.value), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in (batch.slice(i, SLICE) for batch in batches for i in range(0, batch.num_rows, SLICE)):
            ids = [known.of(text) + end for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = id_and_text(docs, id_column, text_column)
    key = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.mapInArrow(encode, f"doc_id {key}, ids binary").withColumn("n", F.octet_length("ids") / 4)
    rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / length).cast("int") - 1)))
    start = F.col("piece").cast("long") * length
    return rows.select("doc_id", "piece", start.alias("start"), F.least(F.lit(length), F.col("n") - start).cast("long").alias("length"), F.substring("ids", (start * 4 + 1).cast("int"), F.lit(length * 4)).alias("ids"))


def best_fit(demands: np.ndarray, capacities: Sequence[float], weights: Sequence[float], rule: str = "norm") -> np.ndarray:
    """The bin of each row of ``demands`` (one column for each capacity), largest rows first.

    ``norm`` takes the bin with the least weighted norm of what stays free,
    ``dot`` the one whose free room points most in the direction of the row.
    A row opens a new bin if no bin has room for it in every column.
    """
    sizes = demands / np.asarray(capacities, float)
    if (sizes > 1).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    weights = np.asarray(weights, float)
    bins = np.empty(len(sizes), np.int64)
    free, names, opened = np.empty((0, sizes.shape[1])), np.empty(0, np.int64), 0
    order = np.lexsort((np.arange(len(sizes)), -sizes.max(1)))
    smallest = sizes.min(0)
    for item in order:
        size = sizes[item]
        fits = np.flatnonzero((free >= size - 1e-12).all(1))
        if len(fits):
            room = free[fits]
            score = ((room - size) ** 2) @ weights if rule == "norm" else -(room * size) @ weights
            at = fits[score.argmin()]
            free[at] -= size
            bins[item] = names[at]
        else:
            at, bins[item] = len(free), opened
            free, names, opened = np.vstack([free, 1 - size]), np.append(names, opened), opened + 1
        if (free[at] < smallest - 1e-12).any():  # nothing fits there any more
            free, names = np.delete(free, at, 0), np.delete(names, at)
    return bins


def pack(pieces: DataFrame, groups: int, capacities: Sequence[int] = CAPACITIES, weights: Sequence[float] = WEIGHTS, rule: str = "norm") -> DataFrame:
    """``pieces`` with the sequence each one belongs to and its offset there.

    The rows, which need columns doc_id, piece and length, are dealt into
    ``groups`` by a hash and each group is packed by itself, so that at most
    one sequence of a group stays badly filled. Equal rows are packed as often
    as they are there. ``capacities`` and ``weights`` are for tokens, documents
    and attention cost.
    """

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        length = rows["length"].to_numpy(np.int64)
        bins = best_fit(np.column_stack([length, np.ones_like(length), length**2]), capacities, weights, rule)
        rows["sequence_id"] = bins + (int(key[0]) << 32)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - length
        return rows

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    group = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups))
    return pieces.groupBy(group.alias("_group")).applyInPandas(place, schema)


def packing_groups(documents: int) -> int:
    """How many groups to pack: each has about GROUP_ROWS last pieces of documents."""
    return max(1, -(-documents // GROUP_ROWS))


def word_vocabulary(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 4096 tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = token_pieces(docs, word_vocabulary()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, packing_groups(docs.count()))
