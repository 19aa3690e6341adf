"""Find secrets in texts, also inside encoded and compressed parts of them.

A worklist starts with the text. Each layer is scanned. The layer with all its
URL and Unicode escapes decoded becomes a further layer, and so does each part
that is base64 (of text or of compressed data), until nothing new turns up.
Findings in a layer are reported where their encoded form stands in the text.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quarry.llm.words import LOWER, per_text
from quarry.plans import table_path

#: Kinds of secrets in the order of reports: pattern, the group whose length counts, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
_ASSIGN_HINTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
#: URL escapes in a row, or Unicode escapes in a row.
_ESCAPES = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 in lines; a line break may also be written as it is in JSON strings.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[^\S\n]*+(?:\n|(?:\\r)?\\n)[^\S\n]*+[A-Za-z0-9+/_-]++)++={0,2}")
_CODE = re.compile(r"(?:(?<=\\n)|(?<![\\A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]+={0,2}")
_STANDARD = str.maketrans("-_", "+/")
_HEX = re.compile(r"[0-9A-Fa-f]+")
#: How gzip data begins in base64, and zlib data after the end of a word.
_PACKED = re.compile(r"H4sI|(?<![A-Za-z0-9])e[AFJN]")
#: Plain text inside other data.
_TEXT = re.compile(rb"[\t\n\r\x20-\x7E]{10,}")
#: Compressed data is scanned in pieces of this many bytes, each with the end of the one before.
PIECE, OVERLAP = 1 << 24, 1 << 12
#: Data compressed over and over, in pieces of that size, is not opened beyond this depth.
DEEPEST = 100
FINDINGS = "spans array<struct<kind:string,start:long,end:long,depth:int>>, unopened int"


class Layer(NamedTuple):
    text: str
    depth: int
    #: Where in the original text each place here begins and where it ends; none if this is the original.
    begins: np.ndarray | None = None
    ends: np.ndarray | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The place in the original text of a part of this one."""
        return (start, end) if self.begins is None else (int(self.begins[start]), int(self.ends[end]))

    def unescaped(self, text: str, places: np.ndarray) -> Layer:
        """The layer ``text``, whose characters begin at ``places`` here."""
        return Layer(text, self.depth + 1, *((places, places) if self.begins is None else (self.begins[places], self.ends[places])))

    def inside(self, text: str, start: int, end: int) -> Layer:
        """A layer all of whose characters come from the same part of this one."""
        return Layer(text, self.depth + 1, *(np.broadcast_to(np.int64(place), len(text) + 1) for place in self.origin(start, end)))


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the secrets that stand in ``text`` as they are."""
    lower = text.encode().translate(LOWER)
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign" and not any(hint in lower for hint in _ASSIGN_HINTS) or kind == "access" and b"akia" not in lower:
            continue
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                yield kind, *match.span()


def _unescape(text: str) -> tuple[str, np.ndarray]:
    """``text`` with its escapes decoded, and the place in ``text`` of each character and of the end."""
    out, places, done = [], [], 0
    for match in _ESCAPES.finditer(text):
        plain = (_from_url if match[1] else _from_unicode)(match[0])
        out += text[done : match.start()], plain
        places += np.arange(done, match.start()), match.start() + np.arange(len(plain)) * len(match[0]) // max(1, len(plain))
        done = match.end()
    return "".join([*out, text[done:]]), np.concatenate([*places, np.arange(done, len(text) + 1)])


def _unescape_all(text: str) -> tuple[str, np.ndarray]:
    """The same for escapes that only appear when others are decoded, however deep, in one pass.

    No secret holds characters beyond ASCII, so a replacement stands for those.
    """
    out: list[str] = []
    places: list[int] = []
    for place, character in enumerate(text):
        out.append(character)
        places.append(place)
        while out[-1] in "0123456789abcdefABCDEF":
            for mark, length in (("%", 3), ("\\x", 4), ("\\u", 6)):
                escape = "".join(out[-length:])
                if len(escape) == length and escape.startswith(mark) and _HEX.fullmatch(escape, len(mark)):
                    break
            else:
                break
            code = int(escape[len(mark) :], 16)
            out[-length:] = [chr(code) if code < 128 else "\ufffd"]
            del places[len(out) :]
    return "".join(out), np.array([*places, len(text)])


def _from_url(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _from_unicode(run: str) -> str:
    units = [int(x, 16) for x in re.findall(r"\\[ux]([0-9A-Fa-f]+)", run)]
    return b"".join(unit.to_bytes(2, "little") for unit in units).decode("utf-16-le", "replace")


def _is_compressed(data: bytes) -> bool:
    return data[:3] == b"\x1f\x8b\x08" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0


def _inflate(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The content of zlib or gzip data, one member after the other; what is broken or no further member ends it."""
    unfold = zlib.decompressobj(zlib.MAX_WBITS | 32)
    for piece in pieces:
        while piece:
            if unfold.eof:
                if not _is_compressed(piece):
                    return
                unfold = zlib.decompressobj(zlib.MAX_WBITS | 32)
            try:
                out = unfold.decompress(piece, PIECE)
            except zlib.error:
                return
            if out:
                yield out
            piece = unfold.unused_data if unfold.eof else unfold.unconsumed_tail
    while out := unfold.decompress(b"", PIECE) if not unfold.eof else b"":
        yield out


def _unfolded(data: bytes) -> Iterator[bytes | None]:
    """``data`` with all its compression undone, in pieces; None if it goes too deep.

    Data that unfolds to itself ends where it began.
    """
    seen, depth = set(), 0
    pieces = iter([data])
    while True:
        first = next(pieces, b"")
        while len(first) < PIECE and (more := next(pieces, b"")):
            first += more
        if not _is_compressed(first) or xxh3_128_digest(first) in seen:
            break
        seen.add(xxh3_128_digest(first))
        depth += len(first) >= PIECE
        if depth > DEEPEST:
            yield None
            return
        inner = _inflate(chain([first], pieces))
        content = next(inner, None)
        if content is None:  # it only looked compressed
            break
        pieces = chain([content], inner)
    yield first
    for piece in pieces:
        yield first[-OVERLAP:] + piece
        first = piece


def _readable(data: bytes) -> str | None:
    """The data as text, if it is that: UTF-8 without control characters other than white space."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and not re.search(r"[\x00-\x08\x0E-\x1F\x7F]", text) else None


def _unwrapped(text: str) -> Iterator[tuple[str, int, int]]:
    """Base64 that goes over several lines, without the line breaks, and its start and end.

    All lines are equally long but the last, and the first if it begins after
    other text. A shorter line before or after the equal ones may as well be
    plain text, so they are given with and without it.
    """
    for block in _WRAPPED.finditer(text):
        lines = [(line[0], *line.span()) for line in _CODE.finditer(text, *block.span())]
        sizes = [len(code) for code, _, _ in lines]
        first = 0
        while first < len(lines):
            last = first
            while last + 1 < len(lines) and sizes[last + 1] == sizes[first]:
                last += 1
            before = first > 0 and sizes[first - 1] < sizes[first]
            after = last + 1 < len(lines) and sizes[last + 1] < sizes[first]
            for a in {first, first - before}:
                for b in {last, last + after}:
                    if a < b:
                        yield "".join(code for code, _, _ in lines[a : b + 1]), lines[a][1], lines[b][2]
            first = last + 1


def _decoded(code: str) -> Iterator[str | None]:
    """The texts that base64 holds; None for what is compressed too deeply.

    Letters before the code, such as those of a path, look like a part of it.
    If the whole is no text, it is therefore read from each of the four places
    where groups of letters can begin, and stretches of text are taken.
    """
    code = code.rstrip("=").translate(_STANDARD)

    def data(start: int) -> bytes:
        usable = code[start : len(code) - ((len(code) - start) % 4 == 1)]
        return base64.b64decode(usable + "=" * (-len(usable) % 4))

    readable = False
    for piece in _unfolded(data(0)):
        text = piece if piece is None else _readable(piece)
        if piece is None or text is not None:
            readable = True
            yield text
    if readable:
        return
    for start in range(4):
        found = data(start)
        for piece in (found, found[::2], found[1::2]):  # every other byte: text in UTF-16
            yield from (run.decode() for run in _TEXT.findall(piece))
    for begin in _PACKED.finditer(code):
        for piece in _unfolded(data(begin.start())):
            yield piece if piece is None else piece.decode("utf-8", "replace")


class Unwrapper:
    """Gives the layers inside a layer; keeps the places of parts that cannot be opened."""

    def __init__(self) -> None:
        self.unopened: list[tuple[int, int]] = []

    def __call__(self, layer: Layer) -> Iterator[Layer]:
        text = layer.text
        if _ESCAPES.search(text):
            # what is decoded may form new escapes; all of those are decoded together
            again = layer.depth and _ESCAPES.search(_unescape(text)[0])
            yield layer.unescaped(*(_unescape_all if again else _unescape)(text))
        for code, start, end in chain(((run[0], *run.span()) for run in _BASE64.finditer(text)), _unwrapped(text)):
            for plain in _decoded(code):
                if plain is None:
                    self.unopened.append(layer.origin(start, end))
                else:
                    yield layer.inside(plain, start, end)


def find_secrets(text: str) -> tuple[list[tuple[str, int, int, int]], list[tuple[int, int]]]:
    """All secrets (kind, start, end, depth) of ``text`` by start and kind, and the places of unopened parts.

    Depth 0 is the text itself. A layer whose text was seen before at the same
    place is not opened again, so encodings that lead back to themselves end.
    """
    found: dict[tuple[str, int, int], int] = {}
    unwrap, seen = Unwrapper(), set()
    work = [iter([Layer(text, 0)])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = xxh3_128_digest(layer.text.encode()), layer.origin(0, len(layer.text))
        if key in seen:
            continue
        seen.add(key)
        for kind, start, end in scan(layer.text):
            place = kind, *layer.origin(start, end)
            found[place] = min(found.get(place, layer.depth), layer.depth)
        work.append(unwrap(layer))
    order = list(KINDS)
    spans = sorted(((*place, depth) for place, depth in found.items()), key=lambda x: (x[1], order.index(x[0]), x[2]))
    return spans, unwrap.unopened


def _start():
    def one(text: str) -> tuple:
        spans, unopened = find_secrets(text)
        return [dict(zip(("kind", "start", "end", "depth"), span, strict=True)) for span in spans], len(unopened)

    return one


def secrets(text: Column) -> Column:
    """The secrets of each text; null and empty texts have none."""
    return per_text(FINDINGS, _start)(text)


def redact(text: str, mark: str = "<secret>") -> str:
    """``text`` with ``mark`` in place of each secret and each part that cannot be opened; overlapping ones are replaced together."""
    out, done = [], 0
    spans, unopened = find_secrets(text)
    for start, end in sorted([*((start, end) for _, start, end, _ in spans), *unopened]):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redacted(text: Column) -> Column:
    """Each text with a mark in place of its secrets; a null text stays null."""
    clean = per_text("text string", lambda: lambda one: (redact(one),))
    return F.when(text.isNotNull(), clean(text)["text"])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts and digest of the plain ones, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", secrets(docs["text"]).alias("found")).select("doc_id", "found.*")
    plain = F.filter("spans", lambda x: x["depth"] == 0)

    def count(kind: str):
        return F.size(F.filter("plain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.withColumn("plain", plain).select("doc_id", *map(count, KINDS), F.sha2(joined("plain"), 256).alias("base_sha256"), joined("spans").alias("spans"), "unopened")
