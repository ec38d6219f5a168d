"""From raw documents to token ids, stage by stage.

Each stage takes the documents that the one before it kept, applies one
operator of :mod:`riverbank.llm`, and returns documents with the same columns;
the last returns token ids.  Between stages the documents are written to the
shared folder, so a stage that fails can start again from its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm import bpe, contamination, secret_scan, simhash, toxicity
from riverbank.llm.storage import stored
from riverbank.sources.files import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the folder's labels finds toxic."""
    model = toxicity.train(docs, read_source(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the one with the least id, and of several such rows the first.

    Ids may be missing or repeated, so rows are told apart by a number, which
    they keep once written.  Rows without an id come last.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    groups = simhash.near_duplicate_groups(numbered.select(key.alias("key"), "text"), "key")
    copies = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias("_row"))
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    marked = contamination.mark_contamination(docs, read_source(spark, sf_dir, "benchmark"))
    return marked.where("n_hit = 0").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    found = secret_scan.scan_secrets(docs)
    masked = found.withColumn("text", secret_scan.mask_secrets(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    codec = bpe.Codec.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return bpe.encode(docs, codec).select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
