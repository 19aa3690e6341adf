"""Token counts against the library that made the vocabulary."""

import random

import pytest
import sentencepiece

from quarry.llm import token_counts

SCHEMA = "doc_id long, text string, n_tokens string, n_bytes int"
ODD = [
    (1, None, "x", 1),
    (2, "", None, 2),
    (3, " Hello  world's\n\n token 123 é😀 ", "x", 3),
    (4, "ab " * 200_000, "x", 4),
    (5, "x" * 9000, "x", 5),
    (5, "x" * 9000, "x", 5),
    (6, "<s> </s> <unk> <0x0A>", "", 6),
    (7, "日本語のテキスト" * 50_000, "", 7),
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=token_counts.piece_vocabulary())


def random_texts(count):
    dice = random.Random(8)
    letters = ["abcdeth  \n'", "aab ", "".join(map(chr, range(32, 900))), "а́éü€😀 　\x1c\x85\xa0\tΣİ▁", "".join(map(chr, range(128))), "the of and in ", "日本語ー。 的"]
    return ["".join(dice.choices(dice.choice(letters), k=dice.randint(0, 300))) for _ in range(count)]


@pytest.mark.parametrize("batch_size", [1, 7, 50, 1 << 18])
def test_cut_texts_count_like_whole_ones(library, batch_size):
    with open(token_counts.piece_vocabulary(), "rb") as file:
        counter = token_counts.TokenCounter(file.read(), batch_size)
    assert counter.can_cut
    texts = random_texts(1500)
    assert list(counter.count(texts)) == [len(ids) for ids in library.encode(texts)]
    assert all("".join(counter.parts(text)) == text for text in texts)


def test_document_token_counts(spark, tmp_dir, library):
    spark.createDataFrame(ODD, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    found = token_counts.document_token_counts(spark, tmp_dir)
    want = []
    for key, text, *_ in ODD:
        count = len(library.encode(text or ""))
        want.append((key, len((text or "").encode()), count, count > 4096))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_documents(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    assert token_counts.document_token_counts(spark, tmp_dir).collect() == []
