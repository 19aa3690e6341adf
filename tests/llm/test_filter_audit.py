"""The filter audit against a simulation of every order, document by document."""

import random
import re
from collections import defaultdict
from itertools import permutations

from quarry.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, mask string, part int"
LABELS = "doc_id long, quality int, toxic int, text string"
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def simulated(rows, labels):
    """Every order applied to the documents one by one."""
    fails, seen = {}, set()
    for key, text, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        conditions = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text), text in seen]
        seen.add(text)
        fails[key] = {letter for letter, failed in zip("ABCDE", conditions, strict=True) if failed}
    good = {key for key, quality, *_ in labels if quality == 1}
    toxic = {key for key, _, bad, *_ in labels if bad == 1}
    out, shapley = [], defaultdict(int)
    for part in {lang or "" for _, _, lang, *_ in rows}:
        everything = {key for key, _, lang, *_ in rows if (lang or "") == part}
        for order in permutations("ABCDE"):
            kept = set(everything)
            for step, letter in enumerate(order, 1):
                failing = {key for key in everything if letter in fails[key]}
                removed = kept & failing
                redundant, alone = failing - kept, {key for key in failing if fails[key] == {letter}}
                kept = kept - failing
                shapley[part, letter] += len(removed)
                out.append((part, "".join(order), step, *map(len, (kept, removed, redundant, alone, removed & good, removed & toxic))))
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in out)


def test_every_order_of_filters(spark, tmp_dir):
    dice = random.Random(3)
    texts = [None, "", " \n", "A B", "\x1c\xa0 x", "é" * 5, "many words " * 60]
    texts += [" ".join(f"{dice.choice(['w', 'W'])}{dice.randint(0, dice.choice([150, 2000]))}" for _ in range(dice.choice([5, 99, 100, 130]))) + dice.choice(["", "", "|", "#"]) for _ in range(60)]
    rows = [(i, dice.choice(texts), dice.choice(["en", "de", None, "", "EN"]), "x", i) for i in range(300)]
    labels = [(i, dice.choice([0, 1, None]), dice.choice([0, 1, None]), "x") for i in range(0, 350, 2)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_dir}/labels.parquet")
    found = filter_audit.document_filter_orders(spark, tmp_dir)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == simulated(rows, labels)


def test_other_filters(spark):
    """Any filters can be compared once documents are counted by the ones they fail."""
    cells = spark.createDataFrame([("p", 0, 5, 1, 0), ("p", 3, 2, 2, 1), ("p", 1, 1, 0, 0)], "part string, mask int, documents long, good long, toxic long")
    found = {(row.filter_order, row.step): (row.kept, row.removed, row.shapley) for row in filter_audit.filter_orders(cells, "xy").collect()}
    assert found == {("xy", 1): (5, 3, 4), ("xy", 2): (5, 0, 2), ("yx", 1): (6, 2, 2), ("yx", 2): (5, 1, 4)}


def test_no_documents(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_dir}/labels.parquet")
    assert filter_audit.document_filter_orders(spark, tmp_dir).collect() == []
