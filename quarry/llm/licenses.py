"""Find short license notices in texts, also with small errors.

A text is reduced to its words. A notice that may hold k errors is cut into
k + 1 seeds, of which one must stand in the text unchanged; where a seed
stands, the notice is compared exactly and then by bounded-error matching.
In phrases as short as "mit license" the name is the seed, and only the word
after it may hold errors.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, per_text
from quarry.plans import table_path

#: Label and phrase. These phrases count as base findings where they stand without an error.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
#: How many errors the last word of a short phrase may hold. The name before it must stand there exactly.
LOOSE_ENDINGS = {"mit license": 2, "apache license": 2}
#: Label and notice, as words in lower case.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc", "licensed under a creative commons attribution"),
    ("cc", "creative commons attribution"),
    ("cc", "creative commons zero"),
    ("cc", "creativecommons org licenses"),
    ("cc", "creativecommons org publicdomain"),
    ("cc", "licensed under cc by"),
    *(("cc", f"cc by {version}") for version in ("1 0", "2 0", "2 5", "3 0", "4 0")),
    *(("cc", f"cc by {terms}") for terms in ("nc", "nd", "sa")),
    ("cc", "cc0"),
)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BREAKS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORDS_ONLY = LOWER.translate(bytes.maketrans(_BREAKS, b" " * len(_BREAKS)))
FINDINGS = "n_words long, spans array<struct<label:string,notice:string,first_word:long,words:long,start:long,end:long,edits:int>>"


class Found(NamedTuple):
    label: str
    notice: str
    first_word: int
    words: int
    edits: int


def allowed_errors(notice: str) -> int:
    """One error for every ten characters beyond the first ten, so short ones must be exact."""
    return max(0, len(notice) // 10 - 1)


def seeds(notice: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 parts of the notice with their places in it."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


class NoticeSearch:
    """Searches texts of space-separated words for notices."""

    def __init__(self, notices: Iterable[tuple[str, str]]) -> None:
        self.notices = []
        for label, notice in notices:
            errors = LOOSE_ENDINGS.get(notice)
            if errors:
                name, _, loose = notice.rpartition(" ")
                name, parts = f"{name} ", [(-1, f" {name} ")]
            else:
                name, loose, errors = "", notice, allowed_errors(notice)
                parts = seeds(notice, errors)
            near = regex.compile(rf"(?b)(?<= ){name}(?:{regex.escape(loose, literal_spaces=True)}){{e<={errors}}}(?= )")
            self.notices.append((label, notice, errors, parts, near))

    def __call__(self, words: str) -> list[Found]:
        """Each place where a notice stands, in ``words`` with a space before and after each word."""
        found: list[Found] = []
        for label, notice, errors, parts, near in self.notices:
            for offset, part in parts:
                at = words.find(part)
                while at >= 0:
                    start = at - offset
                    if start > 0 and words.startswith(notice, start) and words[start - 1] == " " == words[start + len(notice)]:
                        found.append(Found(label, notice, start, start + len(notice), 0))
                    elif errors:
                        match = near.search(words, max(0, start - errors - 1), start + len(notice) + errors + 1)
                        if match:
                            found.append(Found(label, notice, *match.span(), sum(match.fuzzy_counts)))
                    at = words.find(part, at + 1)
        return self._in_words(found, words) if found else []

    @staticmethod
    def _in_words(found: list[Found], words: str) -> list[Found]:
        """The best match of each notice that begins at a word, with places given in words instead of characters."""
        starts = list(accumulate((len(word) + 1 for word in words[1:-1].split(" ")), initial=1))
        best: dict[tuple[str, int], Found] = {}
        for place in found:
            matched = words[place.first_word : place.words]
            start, end = place.first_word + len(matched) - len(matched.lstrip()), place.words - len(matched) + len(matched.rstrip())
            first = bisect_right(starts, start) - 1
            key = place.notice, first
            if key not in best or place.edits < best[key].edits:
                best[key] = Found(place.label, place.notice, first, bisect_right(starts, end - 1) - first, place.edits)
        return sorted(best.values(), key=lambda x: (x.first_word, x.notice))


def notice_search(notices: Sequence[tuple[str, str]]):
    """A column function that gives a text's word count and the spans where ``notices`` stand.

    Spans hold words counted from 0 and characters of the original text (end
    exclusive). A null or empty text has no words and no spans.
    """

    def start():
        search = NoticeSearch(notices)

        def one(text: str) -> tuple:
            words = text.encode().translate(_WORDS_ONLY).split()
            found = search(f" {b' '.join(words).decode()} ")
            places = [match.span() for match in _WORD.finditer(text)] if found else []
            spans = [
                {"label": x.label, "notice": x.notice, "first_word": x.first_word, "words": x.words, "start": places[x.first_word][0], "end": places[x.first_word + x.words - 1][1], "edits": x.edits}
                for x in found
            ]
            return len(words), spans

        return one

    return per_text(FINDINGS, start)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license labels of every document, with the places of the plain phrases.

    ``score`` is the similarity of the best match: 1 minus its errors per
    character of the notice, or 0 without a match.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", notice_search(PHRASES + NOTICES)(docs["text"]).alias("found")).select("doc_id", "found.*")
    phrases = [phrase for _, phrase in PHRASES]
    exact = F.filter("spans", lambda x: x["notice"].isin(phrases) & (x["edits"] == 0))
    first = F.transform("exact", lambda x: x["first_word"])

    def labels(spans: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")

    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda x: 1 - x["edits"] / F.length(x["notice"]))), F.lit(0.0)).alias("score"),
    )
