"""Word counts and base scores against plain Python; the mixed model against the base on unseen texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riverbank.llm import mixing


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


def check(docs, held_out):
    rows = mixing.score_texts(docs, ~held_out).collect()
    texts = docs.select("doc_id", "text", held_out.alias("h")).collect()
    counts = Counter(t for row in texts if not row.h for t in tokens(row.text))
    total = sum(counts.values())
    slow = Counter()
    for row in texts:
        each = tokens(row.text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in each)
        slow[row.doc_id, row.h, len(each), sum(counts[t] > 0 for t in each), total, round(base, 5)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows) == slow
    assert all(r.score < 0 for r in rows)
    return rows


@pytest.mark.parametrize("frequent", [3, mixing.FREQUENT_WORDS])
def test_odd_texts(documents, monkeypatch, frequent):
    monkeypatch.setattr(mixing, "FREQUENT_WORDS", frequent)
    docs = documents([None, "", "a b A", "É é b", "x" * 3000, "new words only", "a " * 20000, "tab\tand\x0bline\nend"])
    check(docs.unionAll(docs), F.col("doc_id") == 5)


def test_links_are_numbers_that_keep_all_letters():
    texts = [mixing.words_of(text) for text in ["", "a", "\0ab c \0\0 ab", "spelling \0x é longer words", None]]
    slow = [before[-mixing.LINKED:] + b" " + (word[:1] or b" ")
            for words in texts for before, word in zip([b"", *words], words)]
    numbers = mixing.links_of([word for words in texts for word in words]).tolist()
    assert [mixing.link_bytes(number) for number in numbers] == slow
    assert [mixing.link_number(link) for link in slow] == numbers


@pytest.mark.parametrize("most", [1, mixing.COUNTED_WORDS])
def test_word_counts_however_many_a_task_may_hold(documents, monkeypatch, most):
    monkeypatch.setattr(mixing, "COUNTED_WORDS", most)
    docs = documents(["b a b", "a c", "c"] * 4).coalesce(1).withColumn("held_out", F.col("doc_id") % 2 == 1)
    rows = {bytes(row["word"]): (row["count"], row["uses"]) for row in mixing.word_counts(docs).collect()}
    assert {word: rows[word] for word in (b"a", b"b", b"c", b"", b"b a", b"c  ")} == {
        b"a": (4, 8), b"b": (4, 8), b"c": (4, 8), b"": (6, 12), b"b a": (2, 4), b"c  ": (4, 8)}


def test_tallies_add_up_in_order_of_first_use():
    tallies = [pa.table({"word": [b"b", b"a"], "uses": [1, 2]}), pa.table({"word": [b"c", b"b"], "uses": [3, 4]})]
    assert mixing.added_up(tallies).to_pylist() == [
        {"word": b"b", "uses": 5}, {"word": b"a", "uses": 2}, {"word": b"c", "uses": 3}]


def test_no_training_texts_and_no_texts(documents):
    check(documents(["a", "b"]), F.lit(True))
    assert mixing.score_texts(documents(["a"]).limit(0), F.lit(True)).count() == 0


def test_unseen_documents_cost_few_bits(spark, sf001):
    rows = check(spark.read.parquet(os.path.join(sf001, "documents.parquet")), F.col("doc_id") % 5 == 1)
    unseen = [row for row in rows if row.held_out]
    assert sum(row.bits_per_byte for row in unseen) / len(unseen) < 2.7
    assert all(row.bits_per_byte > 0 for row in unseen)


def test_shuffled_words_score_lower(documents):
    """Every text is a made-up sentence whose words follow each other in one order only."""
    sentence = "she sells many old books near our green garden today".split()
    texts = [" ".join(sentence[at:] + sentence[:at]) for at in range(10)] * 20
    texts += [" ".join(sentence), " ".join(random.Random(3).sample(sentence, len(sentence)))]
    scores = {row.doc_id: row.score for row in mixing.score_texts(documents(texts), F.col("doc_id") < 200).collect()}
    assert scores[200] > scores[201] + 3


def test_scores_hardly_depend_on_how_words_are_dealt(spark, sf001, monkeypatch):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    one = {row.doc_id: row.score for row in mixing.score_texts(docs, F.lit(True)).collect()}
    monkeypatch.setattr(mixing, "WORDS_PER_TASK", 2000)
    many = {row.doc_id: row.score for row in mixing.score_texts(docs, F.lit(True)).collect()}
    assert abs(sum(many.values()) / sum(one.values()) - 1) < 0.05
