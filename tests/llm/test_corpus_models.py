"""Near duplicates, context-tree scores, vector search and the pipeline against brute force."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from quarry.llm import language_model
from quarry.llm.components import connected_components
from quarry.llm.language_model import document_scores, score_texts
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.vector_search import Block, search

SCHEMA = "doc_id long, text string, component string, band int"


def prose(dice, count):
    return [f"w{dice.randrange(500)}" for _ in range(count)]


def edited(dice, words, changes):
    words = list(words)
    for _ in range(changes):
        words[dice.randrange(len(words))] = f"e{dice.randrange(10**6)}"
    return words


def groups_by_brute_force(rows, width, percent):
    sets, parent = {}, {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        parent[key] = key

    def root(key):
        return key if parent[key] == key else root(parent[key])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: (len(sets[key]), root(key)) for key in sets}


def test_near_duplicates(spark):
    dice = random.Random(4)
    rows = [(1, None), (2, ""), (3, "One two"), (4, "one TWO"), (5, "one two three four five"), (6, "\n")]
    base = prose(dice, 200)
    shared = prose(dice, 60)
    rows += [(i, " ".join(edited(dice, base, dice.randrange(0, 9)))) for i in range(10, 90)]
    rows += [(i, " ".join(base)) for i in range(90, 120)]
    rows += [(i, " ".join(prose(dice, 100) + shared)) for i in range(120, 150)]
    rows = [(*row, "x", 1) for row in rows]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=4).collect()
    want = groups_by_brute_force(rows, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 50), (50, 60), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50, 100: 50}


def tree_score(text, train, depth=4):
    """Context-tree weighting by the textbook recursion, for the bytes of one text."""
    zeros_ones = defaultdict(lambda: [0, 0])

    def steps(text):
        text = " " * depth + text
        for i in range(depth, len(text)):
            for bit in range(8):
                yield text[i - depth : i], ord(text[i]) >> (8 - bit) | 1 << bit, ord(text[i]) >> (7 - bit) & 1

    for other in train:
        for context, node, bit in steps(other):
            for d in range(depth + 1):
                zeros_ones[context[depth - d :], node][bit] += 1
    children = defaultdict(set)
    for context, node in zeros_ones:
        if context:
            children[context[1:], node].add(context)

    def own(context, node):
        a, b = zeros_ones.get((context, node), (0, 0))
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    memory = {}

    def mixed(context, node):
        if (context, node) not in memory:
            value = own(context, node)
            if len(context) < depth:
                deeper = sum(mixed(child, node) for child in children.get((context, node), ()))
                value = np.logaddexp(value, deeper) - math.log(2)
            memory[context, node] = value
        return memory[context, node]

    total = 0.0
    for context, node, bit in steps(text):
        rate = None
        for d in range(depth, -1, -1):
            a, b = zeros_ones.get((context[depth - d :], node), (0, 0))
            one = (b + 0.5) / (a + b + 1)
            share = 1 if rate is None else math.exp(own(context[depth - d :], node) - math.log(2) - mixed(context[depth - d :], node))
            rate = share * one + (1 - share) * (rate or 0)
        total += math.log10(rate if bit else 1 - rate)
    return total


def test_scores(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(score_texts, "__defaults__", (3, 400))
    dice = random.Random(1)
    rows = [(i, " ".join(dice.choice(["the", "cat", "The", "thin", "is", "at", f"x{dice.randrange(9)}"]) for _ in range(dice.randrange(12)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "never seen before")]
    spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    found = {r.doc_id: r for r in document_scores(spark, tmp_dir).collect()}
    tokens = {key: [*(text or "").lower().split(), "\n"] for key, text in rows}
    held = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in tokens}
    train = Counter(word for key, words in tokens.items() if not held[key] for word in words)
    n = sum(train.values())
    for key, words in tokens.items():
        row = found[key]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[key], len(words), sum(w in train for w in words), n)
        assert math.isclose(row.base_score, sum(math.log10((train[w] + 1) / (n + len(train) + 1)) for w in words), rel_tol=1e-9)
        if key % 5 == 0 or key > 49:
            assert math.isclose(row.score, tree_score(" ".join(words), [" ".join(tokens[k]) for k in tokens if not held[k]]), rel_tol=1e-6)


def test_most_frequent(spark):
    dice = random.Random(8)
    counts = [0, 0, *(int(dice.paretovariate(0.7)) for _ in range(500))]
    table = spark.createDataFrame([(n,) for n in counts], "n long")
    for limit in (0, 1, 40, 300, 1000):
        found = sorted((row.n for row in table.where(language_model.most_frequent(table, limit)).collect()), reverse=True)
        assert len(found) <= limit and found == sorted(counts, reverse=True)[: len(found)]
    assert len(found) == 500


def test_scores_depend_on_the_order_of_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 500)
    rows = [(i, False, "one two three four " * 5) for i in range(20)] + [(20, True, "one two three four"), (21, True, "three one four two")]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).collect()}
    assert found[20].base_score == found[21].base_score and found[20].score > found[21].score + 1


def test_long_texts_are_cut_without_loss(monkeypatch):
    texts = [b"abcdefghij" * 9, b"\n", b"klm \n"]
    whole = np.concatenate([x.grams for x in language_model.portions(texts)])
    monkeypatch.setattr(language_model, "PORTION", 7)
    assert np.array_equal(whole, np.concatenate([x.grams for x in language_model.portions(texts)]))


def test_vector_search(spark):
    random_rows = np.random.default_rng(1).normal(size=(900, 8)).round(2)
    rows = [(i, row.tolist()) for i, row in enumerate(random_rows)]
    rows += [(i, [1.0] * 8) for i in range(900, 960)]
    bad = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] + [1.0] * 7), (1080, [1.0]), (None, [1.0] * 8), (1100, [float("inf")] * 8)]
    df = spark.createDataFrame([(k, v, 1, 1.0) for k, v in rows + bad], "vec_id long, embedding array<double>, leaf int, score double")
    found = defaultdict(list)
    for r in search(df, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 960, 20))
    hits = 0
    for query, near in found.items():
        own = np.array(rows[query][1])
        exact = sorted((-float((np.array(v) * own).sum()), k) for k, v in rows if k != query)[:20]
        assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        hits += len({k for _, k in exact} & {k for k, _ in near})
    assert hits / (20 * len(found)) >= 0.9
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in search(few, "vec_id = 0").collect()] == [(0, 1, 2, 1.0), (0, 2, 1, 0.5)]
    assert search(few.limit(0), "vec_id = 0").count() == 0


def test_block_of_vectors_with_many_copies():
    random = np.random.default_rng(2)
    vectors = np.vstack([random.normal(size=(700, 6)), np.tile(random.normal(size=6) * 3, (3000, 1))])
    ids, leaves = random.permutation(len(vectors)), np.r_[random.integers(0, 3, 700), np.full(3000, 1)]
    block = Block(ids, leaves, vectors, 5)
    assert len(block.ids) == 706
    queries, visits = np.r_[:400, 3600:3700], random.random((500, 3)) < 0.6
    found = defaultdict(list)
    for query, row, score in zip(*block.search(vectors[queries], ids[queries], visits), strict=True):
        found[query].append((row, score))
    for query, seen in zip(queries, visits, strict=True):
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        near = [i for i in np.lexsort((ids, -scores.round(9))) if seen[leaves[i]] and i != query][:5]
        assert [row for row, _ in found[ids[query]]] == ids[near].tolist()
        assert np.allclose([score for _, score in found[ids[query]]], scores[near])


def test_pipeline(spark, tmp_dir):
    dice = random.Random(3)
    good = {i: " ".join(prose(dice, 120)) for i in range(40)}
    good[40] = good[3] + " more"
    good[41] = good[5] + " password=hunter22x"  # made up for the test
    rows = [(i, text, "en", "s", len(text)) for i, text in good.items()] + [(90, None, None, None, None), (91, "short", "en", "s", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    found = corpus_pipeline.run(spark, tmp_dir).collect()
    assert {r.doc_id for r in found} == set(range(40))
