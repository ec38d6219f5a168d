"""Benchmark hits against a brute-force search."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from riverbank.llm import contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items):
    found, hit, doc = set(), set(), words(text)
    for item, passage in items:
        of_item = words(passage)
        width = min(10, len(of_item))
        grams = {tuple(of_item[i:i + width]) for i in range(len(of_item) - width + 1)} if width else set()
        for i in range(len(doc) - width + 1):
            if width and tuple(doc[i:i + width]) in grams:
                found.add(item)
                hit.update(range(i, i + width))
    return len(doc), len(hit), sorted(found)


def check(docs, items):
    known = [(row.item_id, row.text) for row in items.collect()]
    for row in contamination.mark_contamination(docs, items).collect():
        assert (row.n_words, row.n_hit, sorted(row.hit_items)) == search(row.text, known), row.doc_id


def test_odd_texts(spark, documents):
    passage = " ".join(f"Word{i}" for i in range(14))
    items = spark.createDataFrame([(1, passage), (2, "Short one"), (3, None), (4, "..."), (5, passage.upper()), (2, "été À la")],
                                  "item_id long, text string")
    texts = [None, "", "!!", passage, f"x {passage} y {passage}", passage[:60], "a short  ONE, a shorter one", "short one short one",
             passage.replace(" ", "\n- "), "été À la", "été à la", ("filler " * 5000 + passage + " ") * 2]
    check(documents(texts), items)
    repeated = documents(texts).withColumn("doc_id", F.lit(None).cast("long"))
    check(repeated.unionAll(repeated), items)


def test_documents(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    check(read("documents"), read("benchmark"))


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination.mark_contamination(documents(["a b"]).limit(0), items).count() == 0
    assert [row.n_hit for row in contamination.mark_contamination(documents(["a b"]), items.limit(0)).collect()] == [0]


def test_hit_words_are_removed_from_the_text(spark, documents):
    items = spark.createDataFrame([(1, "bad words")], "item_id long, text string")
    marked = contamination.mark_contamination(documents(["Good; BAD, words! End.", "Bad words"]), items)
    cleaned = marked.select("doc_id", contamination.remove_hits(F.col("text"), F.col("hit_spans")).alias("t")).orderBy("doc_id")
    assert [row.t for row in cleaned.collect()] == ["Good! End.", ""]
