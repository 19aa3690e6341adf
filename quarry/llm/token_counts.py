"""Numbers of tokens, without keeping the tokens: to size a corpus or to find texts over a limit.

Texts are encoded in batches of about equal size. A text longer than a batch
is cut first, where no merge can reach across: between two characters that no
piece of the vocabulary holds side by side. So one long text needs no more
memory than many short ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import id_and_text
from quarry.plans import table_path

TOKEN_LIMIT = 4096
#: SentencePiece reads a space as this character, and puts one before each text.
SPACE = "▁"
#: Begins every later part of a cut text, between the space put before it and the part's own first character.
BARRIER = "\n"


class TokenCounter:
    """Counts the tokens of texts, ``batch_size`` characters at a time."""

    def __init__(self, model: bytes, batch_size: int = 1 << 18) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.batch_size = batch_size
        numbers = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in numbers if not (self.processor.is_control(i) or self.processor.is_byte(i) or self.processor.is_unknown(i))]
        self.neighbours = {pair for piece in pieces for pair in pairwise(piece)}
        # unknown characters are counted one by one only if they fall back to bytes; and the text must be read as it is
        plain = self.processor.normalize(" a  b ") == f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}" and self.processor.normalize("ﬁé") == f"{SPACE}ﬁé"
        self.can_cut = plain and any(map(self.processor.is_byte, numbers)) and not any(BARRIER in piece for piece in pieces)
        self.barrier_tokens = len(self.processor.encode(BARRIER))

    def parts(self, text: str) -> Iterator[str]:
        """``text`` in parts of about ``batch_size`` characters, whose tokens together are those of the text."""
        start, end = 0, self.batch_size
        while self.can_cut and end < len(text):
            if (text[end - 1].replace(" ", SPACE), text[end].replace(" ", SPACE)) in self.neighbours:
                end += 1
            else:
                yield text[start:end]
                start, end = end, end + self.batch_size
        yield text[start:]

    def count(self, texts: Iterable[str | None]) -> np.ndarray:
        """The number of tokens of each text; a null text has none."""
        counts: list[int] = []
        batch: list[str] = []
        owners: list[int] = []
        waiting = 0

        def finish() -> None:
            for owner, ids in zip(owners, self.processor.encode(batch, num_threads=1), strict=True):
                counts[owner] += len(ids)
            batch.clear()
            owners.clear()

        for owner, text in enumerate(texts):
            counts.append(0)
            for number, part in enumerate(self.parts(text or "")):
                if number:
                    part = BARRIER + part
                    counts[owner] -= self.barrier_tokens
                batch.append(part)
                owners.append(owner)
                waiting += len(part)
                if waiting >= self.batch_size:
                    finish()
                    waiting = 0
        finish()
        return np.array(counts, np.int64)


@lru_cache(1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: str, limit: int = TOKEN_LIMIT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, and whether these are more than ``limit``.

    ``model`` is the path of a SentencePiece model on the driver. No begin or
    end tokens are counted, and names of special tokens inside a text are
    ordinary text. A null or empty text has no bytes and no tokens. Rows that
    repeat are counted one by one, and other columns are not read.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared.value)
        for batch in batches:
            yield pa.array(counter.count(value.as_py() for value in batch))

    rows = id_and_text(docs, id_column, text_column)
    # not deterministic, so that the count and the comparison with the limit share one encoding
    counted = rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.asNondeterministic()("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def piece_vocabulary(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), piece_vocabulary())
