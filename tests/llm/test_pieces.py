"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riverbank.llm import pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check(docs, path):
    vocabulary, library = pieces.Pieces.load(docs.sparkSession, path), SentencePieceProcessor(model_file=path)
    encoded = pieces.encode(docs, vocabulary).withColumn("decoded", pieces.decode(F.col("ids"), vocabulary))
    for row in encoded.collect():
        ids = library.encode(row.text or "", add_eos=True)
        assert row.ids == ids, (row.text or "")[:80]
        assert row.decoded == library.decode(ids)


def test_odd_texts(documents, path):
    rng = random.Random(3)
    mixed = ["".join(rng.choices("aaabeinrst  \n.,0159é▁ю中", k=rng.randrange(1, 60))) for _ in range(400)]
    check(documents([
        None, "", " ", "   ", "\n", "a  b", "  a b  ", "\ta\r\n b", "▁x ▁▁", "<s> </s> <unk> <0x0A>",
        "ﬁ é é ẛ̣ ½", "日本語テキスト 한국어 \U0001f600\U0001f468‍\U0001f469", "\x00\x01\x1c\x85\xa0​ z",
        " " * 50 + "x" + " " * 17, "word " * 30000, "supercalifragilistic" * 2000, *mixed]), path)


def test_documents(spark, sf001, path):
    check(spark.read.parquet(os.path.join(sf001, "documents.parquet")), path)


def test_other_ids(documents, path):
    docs = documents(["x"])
    vocabulary, library = pieces.Pieces.load(docs.sparkSession, path), SentencePieceProcessor(model_file=path)
    lists = [[], [2], [1, 28705, 264, 0, 13, 2], [264, 287]]
    rows = docs.sparkSession.createDataFrame([(i, ids) for i, ids in enumerate([None, *lists])], "i int, ids array<int>")
    found = {row.i: row.text for row in rows.withColumn("text", pieces.decode(F.col("ids"), vocabulary)).collect()}
    assert found == dict(enumerate(["", *map(library.decode, lists)]))


def test_empty_table_and_no_end(documents, path):
    docs = documents(["", "ab"]).withColumn("ids", F.lit("clash"))
    vocabulary = pieces.Pieces.load(docs.sparkSession, path)
    assert pieces.encode(docs.limit(0), vocabulary).count() == 0
    assert {row.text: row.ids for row in pieces.encode(docs, vocabulary, end=False).collect()} == {"": [], "ab": [534]}
