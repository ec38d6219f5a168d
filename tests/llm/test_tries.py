"""The prefix trie against one built with dictionaries; the chats are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from riverbank.llm import tries

TURNS = "conv_id long, turn long, role string, text string"


def brute(conversations):
    """(conv_id, depth) -> figures, from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        inner = {p[:-1] for p in members if p}
        out[min(convs), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            sorted(c for c in convs if len(conversations[c]) == len(prefix)))
    return out


def trie(turns, *args, **options):
    return {(row.conv_id, row.depth): (row.parent_conv_id, row.n_convs, row.n_children, row.n_leaves, row.saved_chars, row.ends)
            for row in tries.prefix_trie(turns, *args, **options).collect()}


@pytest.mark.parametrize("shard_bytes", [200, 1000, 1 << 20])
def test_matches_dictionaries_for_any_shards(spark, shard_bytes):
    rng = random.Random(shard_bytes)
    chats = {conv: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "", "yes please", "né"])) for _ in range(rng.randrange(6))]
             for conv in range(100, 220)}
    chats |= {conv: [("user", "same"), ("assistant", "again")] for conv in range(40)}
    chats |= {conv: [("user", "long")] * (40 + conv % 3) for conv in range(50, 56)}
    rows = [(conv, turn * 2, role, text) for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    assert trie(spark.createDataFrame(rows, TURNS), ids, shard_bytes=shard_bytes) == brute(chats)


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = [(1, None, None, None), (1, 5, "user", "x"), (2, 0, "", ""), (2, 1, "user", "x"), (None, 0, "user", "lost"),
            (3, 1, "user", "x"), (3, 1, "user", "x")]
    turns = spark.createDataFrame([(*row, 0, "clash") for row in rows], TURNS + ", n_convs int, node string")
    empty, x = ("", ""), ("user", "x")
    assert trie(turns) == brute({1: [empty, x], 2: [empty, x], 3: [x, x]})


def test_role_and_text_are_kept_apart(spark):
    turns = spark.createDataFrame([(1, 0, "a:b", "c"), (2, 0, "a", "b:c")], TURNS)
    assert trie(turns)[1, 0][2] == 2


def test_empty_tables(spark):
    turns = spark.createDataFrame([], TURNS)
    assert trie(turns) == {}
    assert trie(turns, spark.createDataFrame([(7,)], "conv_id long")) == {(7, 0): (None, 1, 0, 1, 0, [7])}


def test_given_conversations(spark, odd_dir):
    turns = spark.read.parquet(os.path.join(odd_dir, "conversations.parquet"))
    found = trie(turns, shard_bytes=2000)
    assert found[min(found)][1] == turns.select("conv_id").distinct().count()
    assert sum(len(node[-1]) for node in found.values()) == found[min(found)][1]
