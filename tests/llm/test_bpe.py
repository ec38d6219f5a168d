"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbank.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, path):
    codec, library = bpe.Codec.load(docs.sparkSession, path), Tokenizer.from_file(path)
    encoded = bpe.encode(docs, codec).withColumn("decoded", bpe.decode(F.col("ids"), codec))
    for row in encoded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, row.text[:80]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_odd_texts(documents, path):
    check(documents([
        None, "", " \n\t ", "a", "aaaaaaaaaaaaa", "It's they'll WE'RE don''t 123 4½ ²", "ΟΔΟΣ Σ İstanbul ß ﬁ é ẛ̣",
        "日本語テキスト 한국어 \U0001f600\U0001f468‍\U0001f469", "x<|endoftext|>y <|startoftext|> <|endoftext|", "\x00\x01\x1c\x85\xa0​ z",
        "!!! ... ?!?! --- <<<>>>", "word " * 30000, "supercalifragilistic" * 300]), path)


def test_documents(spark, sf001, path):
    check(spark.read.parquet(os.path.join(sf001, "documents.parquet")), path)


def test_empty_table(documents, path):
    docs = documents(["x"])
    assert bpe.encode(docs.limit(0), bpe.Codec.load(docs.sparkSession, path)).count() == 0


def test_short_and_long_words_merge_alike():
    # A made-up vocabulary in which merges compete.
    pairs = [("a", "b"), ("b", "a"), ("ab", "ab"), ("a", "a"), ("ab", "a</w>"), ("aa", "b"), ("b", "b</w>")]
    tokens = [*bpe.byte_symbols(), *[s + "</w>" for s in bpe.byte_symbols()], *["".join(pair) for pair in pairs]]
    codec = bpe.Codec({token: i for i, token in enumerate(tokens)}, pairs, "</w>", r"\S+", {})
    words = ["".join(letters) for n in range(1, 9) for letters in itertools.product("ab", repeat=n)]
    assert [codec.encode_short(word.encode()) for word in words] == codec.encode_long([word.encode() for word in words])
    longer = ["ab" * bpe.SHORT_WORD, "a", "ba" * bpe.SHORT_WORD]
    assert codec.encode_words(longer) == [codec.encode_short(word.encode()) for word in longer]
