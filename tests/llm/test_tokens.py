"""Token ids against the libraries that made the vocabularies, and packing."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import bpe, packing

SCHEMA = "doc_id long, text string, ids string, piece int"
ODD = [(1, None, "x", 1), (2, "", None, 2), (3, "Hello  world's\n\n token 123 é😀", "x", 3), (4, "ab " * 30_000, "x", 4), (5, "x" * 9000, "x", 5), (6, "<|endoftext|> <|startoftext|>", "", 6)]


def random_texts(count):
    dice = random.Random(5)
    letters = ["abcdeth  \n'", "aab", "".join(map(chr, range(32, 900))), "а́éü€😀 　\x1c\x85\xa0\tΣİ", "".join(map(chr, range(128)))]
    return ["".join(dice.choices(dice.choice(letters), k=dice.randint(0, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    with open(bpe.byte_vocabulary(), "rb") as file:
        return bpe.read_ranks(file.read())


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_byte_tokens_equal_the_library(ranks, reference):
    encoder = bpe.TextEncoder(ranks)
    for text in random_texts(3000):
        assert encoder.encode(text) == np.array(reference.encode_ordinary(text), "<u4").tobytes(), text


def test_long_runs_are_emitted_before_their_end(ranks):
    transducer, read = bpe.Transducer(ranks), []

    def slowly():
        for byte in b"the cat sat on the mat " * 400:
            read.append(byte)
            yield byte

    next(transducer.encode(slowly()))
    assert len(read) <= 4 * transducer.longest


def test_short_and_long_texts_and_few_remembered_pairs_give_the_same_ids(ranks):
    text = b"the cat sat on theinganderhouse " * 60
    transducer = bpe.Transducer(ranks)
    assert list(transducer.encode(text)) == transducer.encode_short(text) == bpe.Transducer(ranks, limit=5).encode_short(text)


def test_decoding_waits_for_the_rest_of_a_character(ranks):
    tokens = {rank: token for token, rank in ranks.items()}
    ids = [ranks[bytes([byte])] for byte in "a€😀".encode()]
    decoder = bpe.TextDecoder(tokens)
    assert [decoder.feed([i]) for i in ids] == ["a", "", "", "€", "", "", "", "😀"]
    assert decoder.feed(ids[1:2], last=True) == "�"


def test_document_tokens(spark, tmp_dir, reference):
    spark.createDataFrame(ODD, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    for row in bpe.document_tokens(spark, tmp_dir).collect():
        text = {r[0]: r[1] or "" for r in ODD}[row.doc_id]
        ids = reference.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_word_tokens_equal_the_library():
    with open(packing.word_vocabulary(), "rb") as file:
        data = file.read()
    known, tokenizer = packing.TokenIds(data), Tokenizer.from_buffer(data)
    tokenizer.encode_special_tokens = True
    for text in random_texts(3000):
        assert known.of(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_packed_documents(spark, tmp_dir):
    tokenizer = Tokenizer.from_file(packing.word_vocabulary())
    tokenizer.encode_special_tokens = True
    rows = ODD + [(i, "some words " * (i * 37 % 900), "", 0) for i in range(10, 200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    found = packing.packed_documents(spark, tmp_dir).collect()
    pieces, sequences, total = {}, {}, 0
    for row in found:
        pieces[row.doc_id, row.piece] = row
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for key, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        for i in range(0, len(ids), 4096):
            row, part = pieces.pop((key, i // 4096)), ids[i : i + 4096]
            assert (row.start, row.length, row.ids_crc32) == (i, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 4096
    assert len(sequences) <= total / 4096 * 1.03 + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    sizes = np.random.default_rng(2).integers(1, 60, (500, 3))
    bins = packing.best_fit(sizes, (100, 70, 80), (1, 1, 1), rule)
    for name in np.unique(bins):
        assert (sizes[bins == name].sum(0) <= (100, 70, 80)).all()
    with pytest.raises(ValueError, match="exceeds"):
        packing.best_fit(np.array([[101, 1, 1]]), (100, 70, 80), (1, 1, 1))


def test_no_documents(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    assert bpe.document_tokens(spark, tmp_dir).count() == 0
    assert packing.packed_documents(spark, tmp_dir).count() == 0
