import zlib

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.sharding import document_shards, jump_hash, number_slots, shard_of


def plain_jump(key, shards):
    shard, jump = -1, 0
    while jump < shards:
        shard = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_equals_the_scalar_form():
    keys = np.array([0, 1, 2**63, 2**64 - 1, *range(5, 500, 7)], np.uint64)
    for shards in (1, 2, 24, 1000):
        assert jump_hash(keys, shards).tolist() == [plain_jump(int(k), shards) for k in keys]


def test_one_more_shard_only_takes_rows():
    keys = np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64)
    before, after = jump_hash(keys, 24), jump_hash(keys, 25)
    moved = before != after
    assert set(after[moved]) == {24}
    assert abs(moved.mean() - 1 / 25) < 0.005


def test_slots_are_gapless_with_repeated_and_null_rows(spark):
    rows = [(i % 50, "x") for i in range(300)] + [(None, None)] * 30
    df = spark.createDataFrame(rows, "k long, slot_text string").withColumn("shard", shard_of(4, F.col("k")))
    found = number_slots(df, ["k", "slot_text"], cells=3).collect()
    assert len(found) == 330
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_document_shards(spark, tmp_path):
    rows = [(1, "a é", "en"), (2, None, None), (3, "", "x"), (4, "a é", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, shard string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in document_shards(spark, str(tmp_path)).collect()}
    assert [found[i].size for i in (1, 2, 3, 4)] == [12, 8, 8, 12]
    assert found[1].text_crc32 == zlib.crc32("a é".encode()) and found[2].text_crc32 == 0
    assert all(r.grown_shard in (r.shard, 24) for r in found.values())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_shards(spark, str(tmp_path)).count() == 0
