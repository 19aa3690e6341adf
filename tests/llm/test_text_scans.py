"""Licenses, secrets and quality rules against plain restatements on small texts."""

import base64
import gzip
import hashlib
import itertools
import math
import random
import re
import urllib.parse
import zlib
from collections import Counter

import pytest

from quarry.llm import licenses, quality, secret_scan

SPACE = r"[^\x20\x09-\x0D]+"
# Texts made up for the tests; the keys and passwords in them belong to nothing.
SECRET = 'password = "hunter22-x"'
ODD = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "Released under the MIT License.\nMIT-license, the apache\nlicense; gnu General Public License v3"),
    (5, f"é {SECRET} token:abc api_key='Zz09+/=.' SECRET=abcdefg AKIA{'A1' * 8} AKIASHORT {'0a' * 12} {'0a' * 11}"),
    (6, "a b c d e f g h i a b c d e f g h j\nx\nx\n \nx"),
    (7, "##$$ %%  word <tag> | *"),
    (8, "word " * 40_000),
]
SCHEMA = "doc_id long, text string"


def table(spark, tmp_dir, rows=ODD):
    labels = spark.createDataFrame([(4, 1, 0), (6, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    return tmp_dir


def test_licenses(spark, tmp_dir):
    found = {r.doc_id: r for r in licenses.document_licenses(spark, table(spark, tmp_dir)).collect()}
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for key, text in ODD:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for label, phrase in phrases.items() for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        row = found[key]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_notices_with_errors():
    search = licenses.NoticeSearch(licenses.NOTICES)
    text = " x permision is hereby granted free off charge to any person obtaining a copy y "
    (place,) = search(text)
    assert (place.label, place.first_word, place.edits) == ("mit", 1, 2)
    assert search(" permission was never granted to any person ") == []


@pytest.mark.parametrize(("text", "label"), [
    ("licensed under cc by nc 4 0", "cc"),
    ("cc by 4 0", "cc"),
    ("cc by nc sa 3 0", "cc"),
    ("cc0 1 0", "cc"),
    ("https creativecommons org licenses by 4 0", "cc"),
    ("mit licence", "mit"),
    ("mit lcense", "mit"),
    ("apache licnse", "apache"),
    ("apache licence 2 0", "apache"),
    ("gnu general public licence", "gpl"),
])
def test_short_notices(text, label):
    search = licenses.NoticeSearch(licenses.PHRASES + licenses.NOTICES)
    assert {x.label for x in search(f" x {text} y ")} == {label}
    assert search(" it was sent to me in cc by mistake and they limit licences ") == []


def edits(a, b):
    """The edit distance of two words, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_short_notices():
    dice = random.Random(9)
    search = licenses.NoticeSearch(licenses.PHRASES)
    for _ in range(2000):
        word = list("license")
        for _ in range(dice.randrange(5)):
            at = dice.randrange(len(word))
            word[at : at + dice.randrange(2)] = dice.choice(["", "l", "e", "x"])
            word = word or ["x"]
        word, name = "".join(word), dice.choice(["mit", "apache", "submit"])
        found = search(f" the {name} {word} qqqqqq ")
        assert [(x.label, x.first_word, x.edits) for x in found] == ([(name, 1, edits("license", word))] if name != "submit" and edits("license", word) <= 2 else []), word


def test_secrets(spark, tmp_dir):
    found = {r.doc_id: r for r in secret_scan.document_secrets(spark, table(spark, tmp_dir)).collect()}
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for key, text in ODD:
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        line = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        assert found[key].base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert found[key].n_assign == sum(kind == 0 for _, kind, _ in spans)


@pytest.mark.parametrize("hide", [
    lambda x: urllib.parse.quote(x, safe=""),
    lambda x: "".join(f"\\u{ord(c):04x}" for c in x),
    lambda x: base64.b64encode(x.encode()).decode(),
    lambda x: base64.b64encode(gzip.compress(x.encode())).decode(),
    lambda x: base64.b64encode(urllib.parse.quote(x, safe="").encode()).decode(),
    lambda x: urllib.parse.quote(base64.b64encode(base64.b64encode(x.encode())).decode(), safe=""),
])
def test_hidden_secrets_are_found_where_they_stand(hide):
    code = hide(SECRET)
    text = f"before é {code} after"
    spans, _ = secret_scan.find_secrets(text)
    start = text.index(code)
    assert any(kind == "assign" and start <= a < b <= start + len(code) for kind, a, b, _ in spans)
    assert SECRET not in text and secret_scan.find_secrets(secret_scan.redact(text))[0] == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n  ", "\\n"])
def test_secrets_in_wrapped_base64(pack, width, line_break):
    dice = random.Random(5)
    plain = " ".join(f"é{dice.randrange(10**9)}" for _ in range(30)) + f" {SECRET} " + "é" * 40
    for shift in range(0, 60, 7):
        code = base64.b64encode(pack(("x" * shift + plain).encode())).decode()
        lines = line_break.join(code[i : i + width] for i in range(0, len(code), width))
        text = f"-----BEGIN CERTIFICATE-----{line_break}{lines}{line_break}after{line_break}it"
        start = text.index(lines)
        assert any(kind == "assign" and (a, b) == (start, start + len(lines)) for kind, a, b, _ in secret_scan.find_secrets(text)[0])
        assert secret_scan.find_secrets(secret_scan.redact(text))[0] == []


@pytest.mark.parametrize("text", ['"password": "\\u0068unter2222"', "token = %61bcdef12", "x%20y \\x70assword = %68unter2222"])
def test_escaped_secrets_apart_from_their_keys(text):
    # made up for the test
    (span,), _ = secret_scan.find_secrets(f"é %41 {text} after")
    assert span[0] == "assign" and span[2] == 6 + len(text.rstrip('"'))
    assert not re.search("unter|cdef", secret_scan.redact(text)) and secret_scan.redact(f"{text} after").endswith(" after")


def test_encodings_that_repeat_end():
    assert secret_scan.find_secrets("%25" * 50 + " %41" * 50) == ([], [])


def repeated(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)})


def test_quality(spark, tmp_dir):
    found = {r.doc_id: r for r in quality.document_quality(spark, table(spark, tmp_dir, ODD[:-1])).collect()}
    for key, text in ODD[:-1]:
        text = text or ""
        words = re.findall(SPACE, text)
        lines = [line for line in text.split("\n") if re.search(SPACE, line)]
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), repeated(words))
        assert row.base_failed == (len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_tells_clean_text_from_junk(spark, tmp_dir):
    dice = random.Random(2)
    clean = [(i, " ".join(f"w{dice.randrange(12)}" for _ in range(200))) for i in range(60)]
    junk = [(i, " ".join(f"z{dice.randrange(12)}$$" for _ in range(200))) for i in range(60, 80)]
    docs = spark.createDataFrame(clean + junk, SCHEMA)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge(docs, labels).where("quality.score >= -0.25").collect()}
    assert kept == set(range(60))


def test_quality_does_not_depend_on_corpus_size(spark):
    """The score is a mean over words and pairs, and more raw text of the same kind does not change it."""
    dice = random.Random(4)
    texts = [" ".join(f"w{min(dice.randrange(40), dice.randrange(40))}{'' if i % 3 else 'x'}" for _ in range(50)) for i in range(30)]
    trusted = [i for i in range(30) if i % 3]
    parts = [[*text.split(), *itertools.pairwise(text.split())] for text in texts]
    everywhere, good = Counter(itertools.chain(*parts)), Counter(itertools.chain(*(parts[i] for i in trusted)))
    n, g, added = everywhere.total(), good.total(), 2 * len(everywhere)

    def score(grams):
        return sum(math.log((good[x] + added * everywhere[x] / n) / (g + added) / (everywhere[x] / n)) for x in grams) / len(grams)

    for copies in (1, 100):
        docs = spark.createDataFrame([(i + 1000 * copy, text) for copy in range(copies) for i, text in enumerate(texts)], SCHEMA)
        ratio = quality.fit_ratio(docs, trusted)
        rows = docs.where("doc_id < 1000").select("doc_id", quality.measure(spark, ratio)(docs["text"])["score"].alias("score")).collect()
        # a few words and pairs share a bucket, which the plain count does not know
        assert all(row.score == pytest.approx(score(parts[row.doc_id]), abs=0.02) for row in rows)


def test_no_documents(spark, tmp_dir):
    table(spark, tmp_dir, [])
    for query in (licenses.document_licenses, secret_scan.document_secrets, quality.document_quality):
        assert query(spark, tmp_dir).count() == 0


def test_long_texts_take_time_in_proportion():
    # one run of two million characters beside an escape, and a notice repeated 50,000 times
    assert secret_scan.find_secrets("%41 " + "~" * 2_000_000) == ([], [])
    assert secret_scan.find_secrets("z" * 2_000_000 + "\n" + "z" * 2_000_000) == ([], [])
    search = licenses.NoticeSearch(licenses.PHRASES)
    assert [x.first_word for x in search(" " + "the mit license " * 50_000)] == list(range(1, 150_000, 3))


@pytest.mark.parametrize("chain", ["%" + "25" * 30_000 + "41", "%3" * 20_000 + "5" * 3, "\\u005cu0" * 5_000 + "041", "%" + "25" * 30_000])
def test_long_chains_of_escapes(chain):
    """Escapes that turn into further escapes, made up to be as deep as the text is long."""
    assert "assign" in {kind for kind, *_ in secret_scan.find_secrets(f"100{chain} token = %2561bcdef12 end")[0]}


MADE_UP = b"password = hunter2222"


@pytest.mark.parametrize(
    "data",
    [
        MADE_UP,
        gzip.compress(gzip.compress(gzip.compress(MADE_UP))),
        gzip.compress(b"first") + gzip.compress(MADE_UP),
        zlib.compress(b"much " * 15_000 + MADE_UP),
        gzip.compress(zlib.compress(b"much " * 15_000 + MADE_UP)),
        MADE_UP.decode().encode("utf-16-le"),
        b"x \xc3\xa9 " + MADE_UP,
    ],
    ids=["plain", "nested", "second member", "large", "large and nested", "UTF-16", "looks compressed"],
)
@pytest.mark.parametrize("before", ["", "http://a.com/d/", "id-", "x/", "xy_"])
def test_secrets_in_encoded_data(monkeypatch, data, before):
    """Base64 is found wherever it starts, and all that it holds is scanned, piece by piece."""
    monkeypatch.setattr(secret_scan, "PIECE", 1 << 12)
    monkeypatch.setattr(secret_scan, "OVERLAP", 1 << 6)
    text = f"see {before}{base64.b64encode(data).decode()} there"
    spans, unopened = secret_scan.find_secrets(text)
    assert [kind for kind, *_ in spans] == ["assign"] and not unopened
    assert base64.b64encode(data).decode() not in secret_scan.redact(text)
    assert secret_scan.redact(text).startswith("see ") and secret_scan.redact(text).endswith(" there")
