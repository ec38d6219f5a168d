"""The operators applied to the document tables of a folder.

Each job takes ``(spark, source_dir)`` and returns one row per document, with
long intermediate results (texts, spans, ids) reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm import (
    bpe,
    chat,
    contamination,
    mixing,
    pieces,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from riverbank.sources.files import read_source

SHARDS = 8


def documents_by_shard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard among eight, its place there, and its shard once a ninth is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_source(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    return sharding.number_slots(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def documents_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return quality.judge_quality(docs).drop("text")


def documents_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    marked = contamination.mark_contamination(docs, read_source(spark, source_dir, "benchmark"))
    ids = F.array_sort(F.transform("hit_items", lambda item: item.cast("string")))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(docs).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for the ids that a hash puts into one of ``folds`` parts."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == fold


def documents_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that saw no label of the held-out quarter."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_source(spark, source_dir, "labels")
    model = toxicity.train(docs, labels.where(~in_fold("doc_id", 4, 2)))
    scored = docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def documents_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds secrets, counted by kind."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs).select("doc_id", "secrets")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in secret_scan.KINDS if kind != "novel"],
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), count("novel"))


def documents_token_ids(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as token counts and digests.

    ``tokenizer`` is a vocabulary file; by default the word-level one in the
    folder that TOKENIZER_DIR names.
    """
    codec = bpe.Codec.load(spark, tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, codec).select("doc_id", "ids", bpe.decode(F.col("ids"), codec).alias("decoded"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_piece_ids(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Every document cut into sentence pieces and joined again, as token counts and digests.

    ``model`` is a vocabulary file; by default the one in the folder that
    TOKENIZER_DIR names.
    """
    vocabulary = pieces.Pieces.load(spark, model or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, vocabulary).select("doc_id", "ids", pieces.decode(F.col("ids"), vocabulary).alias("decoded"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return mixing.score_texts(docs, ~in_fold("doc_id", 5, 1))


def documents_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that also occur in an earlier one."""
    cut = repeats.remove_repeats(read_source(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def conversations_repaired(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every chat turn with a legal role and its rendered text."""
    return chat.repair_roles(read_source(spark, source_dir, "conversations"))
