"""Removed passages against a search through all runs of bytes."""

from __future__ import annotations

import os
import random

from riverbank.llm import repeats


def slow(texts):
    first, out = {}, {}
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        runs = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, run in enumerate(runs):
            if first.get(run, doc_id) < doc_id:
                gone[i:i + 50] = b"\1" * 50
        for run in runs:
            first.setdefault(run, doc_id)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        out[doc_id] = (len(data), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def check(docs):
    expected = slow([(row.doc_id, row.text) for row in docs.collect()])
    rows = repeats.remove_repeats(docs).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.n_bytes, len(row.spans), bytes(row.kept)) == expected[row.doc_id], row.doc_id
    return rows


def test_odd_texts(documents):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    passage, long = letters(300), letters(9000)
    texts = [None, "", passage[:49], passage, passage, letters(80) + passage[40:140] + letters(30) + passage[100:190], passage[10:59],
             passage[10:60], "x" * 500, "y" + "x" * 60 + "z", "ab" * 200, "ba" * 100, long, long[:4000] + "!" + long[4000:], long[2000:2050]]
    check(documents(texts + [passage[i:i + 60] + letters(5) for i in range(0, 200, 7)]))


def test_pieces_of_long_texts_and_many_ranges(documents, monkeypatch):
    rng = random.Random(9)
    monkeypatch.setattr(repeats, "PIECE", 700)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 2000)
    text = "".join(rng.choices("abc de", k=5000))
    check(documents([text, text[300:2900] + "x" + text[2900:], text[::-1]]))


def test_a_passage_that_fills_several_ranges(documents, monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 500)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(55)
    texts = [letters(rng.randrange(30)) + passage[rng.randrange(6):] + letters(rng.randrange(30)) for _ in range(150)]
    check(documents(texts + texts[:40]))


def test_documents(spark, sf001):
    rows = check(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    assert any(row.spans for row in rows)


def test_texts_that_share_an_id_are_cut_by_themselves(spark):
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    known, own = letters(120), letters(400)
    rows = [(1, known), (5, letters(30) + known), (5, own), (5, own), (5, None), (None, own[:60]), (None, letters(90)), (7, own)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    left = sorted(((row.doc_id or 0), bytes(row.kept).decode()) for row in found)
    assert left == sorted([(1, known), (5, rows[1][1][:30]), (5, own[60:]), (5, own[60:]), (5, ""), (0, own[:60]), (0, rows[6][1]), (7, "")])


def test_empty_table(documents):
    assert repeats.remove_repeats(documents(["x"]).limit(0)).count() == 0
