"""The trie of conversations against one built in memory."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, a string, depth string"


def trie(rows, more=()):
    """Every node, from the members of each beginning."""
    talks = {key: [] for key in more}
    for key, turn, role, text, *_ in rows:
        if key is not None:
            talks.setdefault(key, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {key: tuple(turn[2:] for turn in sorted(turns)) for key, turns in talks.items()}
    members = {}
    for key, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(key)
    out = []
    for node, keys in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(map(str, sorted(key for key in keys if talks[key] == node)))
        out.append(
            (
                min(keys),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(keys),
                sum(len(other) == len(node) + 1 for other in subtree),
                sum(other not in parents for other in subtree),
                sum((len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out)


def made_up_talks():
    """Made up for the test: few different turns, so that many conversations begin alike."""
    dice = random.Random(4)
    rows = [(None, 1, "user", "lost", "", "")]
    for key in range(0, 200_000, 1000):
        for turn in range(dice.randint(1, 6)):
            rows.append((key, dice.choice([turn, turn, turn, None]), dice.choice(["user", "user", None]), dice.choice(["hi", "hi", "hé😀", "", None, "long " * 50]), "x", "y"))
    rows += [(key, turn, "user", f"same {turn}", "", "") for key in range(7, 400) for turn in range(3)]
    rows += [(5, turn, "user", str(turn % 3), "", "") for turn in range(300)]
    return rows + rows[20:30]


@pytest.mark.parametrize("proved", [1, 3, 1 << 62])
def test_trie(spark, monkeypatch, proved):
    """The result is the same however many single nodes the sketch proves to be single."""
    mark_single = prefix_trie.mark_single

    def mark_fewer(rows):
        marks = {name: f"{name} and {a} % {proved} = 0" for name, a in (("single", "a"), ("parent_single", "parent_a"))}
        return mark_single(rows).withColumns({name: F.expr(mark) for name, mark in marks.items()})

    monkeypatch.setattr(prefix_trie, "mark_single", mark_fewer)
    rows = made_up_talks()
    empty = [(-3,), (0,), (123_456_789_012,)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(empty, "conv_id long"))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect())) == trie(rows, [key for (key,) in empty])


def test_sketch_never_counts_too_low():
    values = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, (2, 3000))
    batches = [pa.RecordBatch.from_arrays([pa.array(part) for part in values[:, i : i + 1000]], ["a", "b"]) for i in (0, 1000, 2000)]
    sketch = prefix_trie.Sketch(1 << 16)
    # the first thousand come from two tasks
    (tasks,) = [[*sketch.count(iter(batches)), *sketch.count(iter(batches[:1]))]]
    more = {batch["slice"][0].as_py(): np.unpackbits(np.frombuffer(batch["more"][0].as_py(), np.uint8)) for batch in sketch.merge(iter(tasks))}
    places = sketch.places(*values).astype(int)
    several = np.array([[more[place >> 16][place & 0xFFFF] for place in row] for row in places]).all(0)
    assert several[:1000].all()
    assert several[1000:].mean() < 0.01


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
