"""Fingerprints and groups against brute force over all pairs."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import xxhash

from riverbank.llm import simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def slow_groups(rows, max_bits=4):
    prints = {}
    for doc_id, value in rows:
        prints[value] = min(prints.get(value, doc_id), doc_id)
    values = np.array(list(prints), np.uint64)
    least = np.array([prints[int(v)] for v in values])
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
    while True:
        after = np.array([least[row].min() for row in near])
        if (after == least).all():
            return dict(zip(values.tolist(), least.tolist()))
        least = after


def check(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert len(rows) == len(texts)
    found = [(row.doc_id, row.fingerprint % 2**64) for row in rows]
    assert all(value == slow_fingerprint(texts[doc_id]) for doc_id, value in found)
    groups = slow_groups(found)
    assert all(row.component_id == groups[row.fingerprint % 2**64] for row in rows)
    return rows


def test_odd_texts(documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    near = []
    for _ in range(60):
        words[rng.randrange(400)] = "changed"
        near.append(" ".join(words))
    rows = check(documents([None, "", " \n", "one", "ONE", "one two\tthree", "É é é é é", "word " * 70000, *near, *near]))
    assert len({row.component_id for row in rows}) < len(near) // 2


def test_documents(spark, sf001):
    check(spark.read.parquet(os.path.join(sf001, "documents.parquet")))


def test_buckets_cut_into_pieces_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 8)
    rng = random.Random(1)
    value, rows = rng.getrandbits(64), []
    for doc_id in range(400):
        value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
        rows.append((doc_id, value))
        if doc_id % 50 == 0:
            value = rng.getrandbits(64)
    signed = [(int(np.uint64(v).astype(np.int64)),) for _, v in rows]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long").distinct())
    joined = {row.node: row.component for row in simhash.connected_components(links).collect()}
    groups = slow_groups(rows)
    found = {}
    for (value,), (_, raw) in zip(signed, rows):
        found.setdefault(joined.get(value, value), set()).add(groups[raw])
    assert all(len(each) == 1 for each in found.values()) and len(found) == len(set(groups.values()))


def test_empty_table(documents):
    assert simhash.near_duplicate_groups(documents(["x"]).limit(0)).count() == 0
