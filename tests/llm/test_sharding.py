"""Shards against the published algorithm written as a plain loop."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from riverbank.llm import sharding


def jump(key: int, shards: int) -> int:
    state, now, following = key % 2**64, -1, 0
    while following < shards:
        now = following
        state = (state * 2862933555777941757 + 1) % 2**64
        following = int((now + 1) * (float(1 << 31) / float((state >> 33) + 1)))
    return now


def test_shards_follow_the_published_algorithm(spark):
    rows = spark.range(0, 3000).withColumn("hash", F.xxhash64("id"))
    for shards in (1, 2, 8, 33):
        for row in sharding.assign_shards(rows, "id", shards).collect():
            assert (row.shard, row.grown_shard) == (jump(row.hash, shards), jump(row.hash, shards + 1))
            assert row.grown_shard in (row.shard, shards)


def test_slots_are_gapless_and_rows_stay_whole(spark, documents):
    docs = documents(["a", "a", None, "", "b" * 1000] * 40).unionAll(
        spark.createDataFrame([(None, None, None)] * 3 + [(7, "again", "x")] * 2, "doc_id long, text string, shard string"))
    placed = sharding.number_slots(sharding.assign_shards(docs, "doc_id", 4), ["doc_id", "text"], buckets=8).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert len(placed) == 205
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len({row.shard for row in placed if row.doc_id is None}) == 1


def test_empty_table(spark, documents):
    docs = documents(["x"]).limit(0)
    assert sharding.number_slots(sharding.assign_shards(docs, "doc_id", 4), ["doc_id"]).count() == 0
