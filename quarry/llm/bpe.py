"""Byte-level BPE with a transducer: text to token ids, and ids back to text.

The merges are compiled into a finite-state transducer while texts are read.
Its states are the beginnings of tokens, and a step into a state names the
tokens that may end there. Two facts of BPE pick the right one. A sequence of
tokens is the encoding of its text exactly if each neighbouring pair is the
encoding of that pair's text; and so the encoding of a prefix ends in the only
token that may follow the encoding of what stands before it. A token is
emitted once every longer token that may still come leaves it as it is, which
the longest token bounds.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import Remembered, id_and_text, texts
from quarry.plans import table_path

#: How a text is split before it is encoded, as this vocabulary was made.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for ASCII text.
SPLIT_ASCII = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r 0-9A-Za-z]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
#: A space beside other white space or at an end of the text.
_SPACES = re.compile(r" (?:\s|\Z)|\s |\A ")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class State(dict):
    """The states after each next byte; ``ends`` are the tokens that end here, the longest first: length, id, followers."""

    __slots__ = ("ends", "make", "text")

    def __init__(self, text: bytes, ends: list[tuple[int, int, Follows]], make: Callable[[bytes, int], State]) -> None:
        super().__init__()
        self.text, self.ends, self.make = text, ends, make

    def __missing__(self, byte: int) -> State:
        state = self[byte] = self.make(self.text, byte)
        return state


class Follows(dict):
    """Whether one token may stand after each other token; it may begin a text (-1)."""

    __slots__ = ("judge", "token")

    def __init__(self, token: int, judge: Callable[[int, int], bool]) -> None:
        super().__init__({-1: True})
        self.token, self.judge = token, judge

    def __missing__(self, before: int) -> bool:
        allowed = self.judge(before, self.token)
        self[before] = allowed
        return allowed


class Transducer:
    """Encodes byte strings. States, steps and pairs of tokens are worked out when first needed.

    There are no more states than beginnings of tokens; pairs are remembered
    up to ``limit``.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 1 << 18) -> None:
        self.ranks, self.limit = ranks, limit
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.beginnings = {token[:i] for token in ranks for i in range(len(token))}
        self.edges: dict[int, dict[int, list[tuple[int, bytes]]]] = {0: {}, -1: {}}
        self.follows: dict[int, Follows] = {}
        self.pairs = 0
        self.states: dict[tuple[bytes, bytes], State] = {}
        self.start = State(b"", [], self._step)

    def merge(self, text: bytes, until: int = 1) -> list[bytes]:
        """The parts of a short text after its merges, the lowest rank first, while there are more than ``until``."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[int, bytes]]:
        """How the part at one end of ``token`` (0: left, -1: right) grew: when each part was made, and the part."""
        known = self.edges[side].get(token)
        if known is None:
            text = self.tokens[token]
            parts = self.merge(text, 2)
            if len(parts) > 2:
                raise ValueError(f"no merges lead to token {token}")
            inner = self.edge(self.ranks[parts[side]], side) if len(text) > 1 else []
            known = self.edges[side][token] = [*inner, (token if len(text) > 1 else -1, text)]
        return known

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` may stand after ``before`` in an encoding.

        It may not if a merge across their border came before one that both
        sides needed to grow to their full size.
        """
        left, right, i, j = self.edge(before, -1), self.edge(token, 0), 0, 0
        never = 1 << 60
        while True:
            across = self.ranks.get(left[i][1] + right[j][1], never)
            grow_left = left[i + 1][0] if i + 1 < len(left) else never
            grow_right = right[j + 1][0] if j + 1 < len(right) else never
            # of equal merges, the one further left comes first
            if across < grow_left and across <= grow_right and across < never:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _judge(self, before: int, token: int) -> bool:
        """``_follows`` for a pair that is not remembered; all pairs are forgotten when there are too many."""
        if self.pairs >= self.limit:
            self.pairs = 0
            for known in self.follows.values():
                known.clear()
                known[-1] = True
        self.pairs += 1
        return self._follows(before, token)

    def _step(self, state: bytes, byte: int) -> State:
        """The state after ``byte``: the longest beginning of a token that the text now ends in, and the tokens that end here."""
        text = state + bytes([byte])
        ends = [text[i:] for i in range(len(text))]
        found = next((end for end in ends if end in self.beginnings), b"")
        tokens = [end for end in ends if end in self.ranks]
        # the longest token holds all others that end here
        key = found, tokens[0]
        if key not in self.states:
            ids = [(len(end), self.ranks[end]) for end in tokens]
            self.states[key] = State(found, [(length, token, self.follows.setdefault(token, Follows(token, self._judge))) for length, token in ids], self._step)
        return self.states[key]

    def encode_short(self, text: bytes) -> list[int]:
        """The token ids of a text that may be held whole."""
        return self._back(self._walk(text, self.start, [(0, -1)])[1])

    @staticmethod
    def _walk(text: bytes, state: State, last: list[tuple]) -> tuple[State, list[tuple]]:
        """Add to ``last`` the token that ends at each place of ``text``, with its length first."""
        place = len(last)
        for byte in text:
            state = state[byte]
            for end in state.ends:
                length, token, follows = end
                if length <= place and follows[last[place - length][1]]:
                    break
            last.append(end)
            place += 1
        return state, last

    def encode(self, text: Iterable[int]) -> Iterator[int]:
        """The token ids of the bytes ``text``, each as soon as it is certain."""
        state, last, text = self.start, [(0, -1)], iter(text)
        while piece := bytes(islice(text, 4 * self.longest)):
            state, last = self._walk(piece, state, last)
            # later tokens begin where ``state`` does or after it; what all ways back from there share is certain
            open_places = set(range(max(0, len(last) - 1 - len(state.text)), len(last)))
            while len(open_places) > 1:
                latest = max(open_places)
                open_places.remove(latest)
                open_places.add(max(0, latest - last[latest][0]))
            (certain,) = open_places
            yield from self._back(last[: certain + 1])
            last = last[certain:]
        yield from self._back(last)

    @staticmethod
    def _back(last: list[tuple]) -> list[int]:
        """The tokens from the first place to the last."""
        out, place = [], len(last) - 1
        while place > 0:
            end = last[place]
            out.append(end[1])
            place -= end[0]
        out.reverse()
        return out


class TextEncoder:
    """Token ids of texts as bytes; words with the space before them, and the parts they are split into, are remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.transducer = Transducer(ranks)
        self.split_ascii, self.split = re.compile(SPLIT_ASCII).findall, regex.compile(SPLIT).findall
        self.parts, self.words = Remembered(self._part), Remembered(self._word)

    def _part(self, part: str) -> bytes:
        data = part.encode()
        whole = self.transducer.ranks.get(data)
        if whole is not None:
            return array("I", (whole,)).tobytes()
        return array("I", self.transducer.encode_short(data) if len(data) < 4 * self.transducer.longest else self.transducer.encode(data)).tobytes()

    def _word(self, word: str) -> bytes:
        # letters alone are never split
        return self.parts[" " + word] if word.isascii() and word.isalpha() else self._several(" " + word)

    def _several(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, (self.split_ascii if text.isascii() else self.split)(text)))

    def encode(self, text: str) -> bytes:
        """A single space between two words always begins a part, so the words can be encoded one by one."""
        if _SPACES.search(text):
            return self._several(text)
        first, *words = text.split(" ")
        return self._several(first) + b"".join(map(self.words.__getitem__, words))


class TextDecoder:
    """Turns ids into text piece by piece; a character cut between two pieces waits for its rest."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


@lru_cache(1)
def _encoder(vocabulary: bytes) -> TextEncoder:
    return TextEncoder(read_ranks(vocabulary))


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of each text: doc_id and ids (binary, little-endian 32-bit).

    ``vocabulary`` is the path of a rank file on the driver. A null or empty
    text has no ids. Texts may be of any length: what is remembered depends on
    their parts alone.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            ids = pa.array([encoder.encode(text) for text in texts(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    rows = id_and_text(docs, id_column, text_column)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, vocabulary: str, piece: int = 1 << 16) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of the ids, decoded in pieces of ``piece`` ids.

    Null ids give an empty text. Ids that end within a character give the
    replacement character there.
    """
    with open(vocabulary, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoder(shared.value).transducer.tokens
        for batch in batches:
            out = []
            for value in batch.column(1):
                ids, decoder = array("I", value.as_py() or b""), TextDecoder(tokens)
                out.append("".join([*(decoder.feed(ids[i : i + piece]) for i in range(0, len(ids), piece)), decoder.feed((), True)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def byte_vocabulary(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    decoded = decode(encode(docs, byte_vocabulary()), byte_vocabulary())
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
