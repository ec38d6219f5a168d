"""The stages in sequence over the document tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_drops_what_it_names(spark, odd_dir):
    docs = first = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        counts.append(docs.count())
        if name != "token ids":
            assert docs.columns == first.columns
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > counts[0] // 2
    assert sum(row.n_tokens for row in docs.collect()) > 100_000


def test_one_row_of_every_group_of_copies_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("river", "stone", "cloud", "grass")]
    rows = [(None, texts[0]), (None, texts[0]), (4, texts[1]), (4, texts[1]), (9, texts[1]),
            (5, texts[2]), (7, texts[2]), (7, texts[3]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(((row.doc_id or 0), row.text) for row in kept) == sorted(
        [(0, texts[0]), (4, texts[1]), (5, texts[2]), (7, texts[3])])
