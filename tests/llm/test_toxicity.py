"""Toxicity on made-up texts: accuracy on texts that the model has not seen."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from riverbank.llm import toxicity


def made_up(spark, rows=600):
    """Random words; one text in four also gets words of a made-up rude list."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rude = ["zorkish", "zorkable", "plimp", "quagg"]
    docs = []
    for i in range(rows):
        words = rng.choices(plain, k=rng.randrange(20, 200))
        toxic = int(i % 4 == 0)
        for _ in range(toxic * max(3, len(words) // 20)):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        docs.append((i, " ".join(words), toxic, 1))
    return spark.createDataFrame(docs, "doc_id long, text string, toxic int, score int")


def test_unseen_texts_are_told_apart(spark):
    rows = made_up(spark)
    labels = rows.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 29 == 1, 1).otherwise(F.col("toxic")).alias("toxic"))
    model = toxicity.train(rows.select("doc_id", "text"), labels)
    scored = rows.where("doc_id >= 300").withColumn("score", model.score(F.col("text"))).collect()
    right = sum((row.score >= toxicity.THRESHOLD) == bool(row.toxic) for row in scored)
    assert right >= 0.97 * len(scored)


def test_odd_rows(spark, documents):
    docs = documents([None, "", "!!!", "plain words", "word " * 50000])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    one = spark.createDataFrame([(3, 1), (3, 1), (0, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    for labels in (none, one):
        scores = [row[0] for row in docs.select(toxicity.train(docs, labels).score(F.col("text"))).collect()]
        assert len(scores) == 5 and all(0 <= score <= 1 for score in scores)


def test_held_out_labels(spark, sf001):
    # The larger folder: the smaller one has some twenty toxic labels, too few to learn from.
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    labels = read("labels")
    model = toxicity.train(read("documents"), labels.where("doc_id % 4 <> 2"))
    seen = read("documents").join(labels.where("doc_id % 4 = 2"), "doc_id").withColumn("score", model.score(F.col("text"))).collect()
    clean = [row for row in seen if not row.toxic]
    assert sum(row.score < toxicity.THRESHOLD for row in clean) >= 0.97 * len(clean)
    toxic = [row for row in seen if row.toxic]
    assert toxic and sum(row.score >= toxicity.THRESHOLD for row in toxic) >= 0.85 * len(toxic)


def test_blocks_add_up_to_the_whole(monkeypatch):
    rng = np.random.default_rng(1)
    dense = (rng.random((500, 12)) < 0.3) * rng.random((500, 12)).round(2)
    dense[:, ::2] = dense[:, 1::2] > 0
    labels = (dense[:, 0] + dense[:, 2] + rng.random(500) > 1.2).astype(int)
    rows, columns = np.nonzero(dense)
    features = toxicity.Features(12, np.searchsorted(rows, np.arange(501)), columns, dense[rows, columns])
    results = []
    for size in (7, 1000):
        monkeypatch.setattr(toxicity, "BLOCK_ROWS", size)
        posterior = toxicity.label_posteriors(features, labels)
        results.append([*posterior, *toxicity.fit_linear(features, posterior)[0]])
    assert np.allclose(*results)
    assert ((np.array(results[0][:500]) > 0.5) == labels).mean() > 0.9


def test_voters_that_repeat_each_other_share_a_vote():
    rng = np.random.default_rng(2)
    labels = (rng.random(4000) < 0.5).astype(int)
    good = [np.where(rng.random(4000) < 0.9, labels, 1 - labels) for _ in range(2)]
    fired = np.column_stack([good[0], good[1], good[1]])
    rows, columns = np.nonzero(fired)
    features = toxicity.Features(6, np.searchsorted(rows, np.arange(4001)), 2 * columns, np.ones(len(rows)))
    assert np.allclose(toxicity.voter_weights(features, labels), [1, 0.5, 0.5], atol=0.05)


def test_no_documents(spark, documents):
    docs = documents(["x"]).limit(0)
    model = toxicity.train(docs, spark.createDataFrame([(0, 1)], "doc_id long, toxic int"))
    assert docs.select(model.score(F.col("text"))).count() == 0
