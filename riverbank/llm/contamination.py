"""Benchmark decontamination: find benchmark passages inside training texts.

Benchmark items are cut into windows of normalised words.  Hashes of their
half-windows form a table that every task holds.  A training text only looks
up half-windows at regular steps, close enough that every full window covers
one; around each hit the full windows are compared word by word.  The corpus
itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.llm.columns import SEPARATORS, ascii_lower, broadcast_within, let, split_words

WINDOW = 10
#: Benchmarks with more windows than this are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_WINDOWS = 2_000_000


def normal_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return split_words(ascii_lower(text), SEPARATORS)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id``, ``gram`` and ``width`` of every window of every item.

    An item of fewer words than ``window`` is one window; one without words
    has none.
    """
    width = F.least(F.size("words"), F.lit(window))
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - width + 1),
                        lambda i: F.array_join(F.slice("words", i, width), " "))
    return (items.select("item_id", normal_words(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", width.alias("width"), F.explode(grams).alias("gram")).distinct())


def window_hits(docs: DataFrame, grams: DataFrame, width: int) -> DataFrame:
    """``doc``, ``at``, ``width`` and ``items`` where ``words`` of ``docs`` hold a gram of ``width`` words."""
    half = (width + 1) // 2
    step = width - half + 1
    keys = grams.select(F.split("gram", " ").alias("words")).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(step)), lambda i: F.xxhash64(F.slice("words", i, half)))).alias("key")).distinct()
    probes = let(F.col("words"), lambda words: F.transform(
        F.sequence(F.lit(0), F.size(words) - half, F.lit(step)),
        lambda at: F.struct(
            F.greatest(at - (step - 1), F.lit(0)).alias("at"),
            F.xxhash64(F.slice(words, at + 1, half)).alias("key"),
            F.slice(words, F.greatest(at - (step - 1), F.lit(0)) + 1,
                    F.least(at, F.lit(step - 1)) + width).alias("near"))))
    windows = F.transform(F.sequence(F.lit(1), F.size("near") - width + 1), lambda i: F.struct(
        (F.col("at") + i - 1).alias("at"), F.array_join(F.slice("near", i, width), " ").alias("gram")))
    return (docs.where(F.size("words") >= width)
            .select("doc", F.explode(probes).alias("probe")).select("doc", "probe.*")
            .join(broadcast_within(keys, MAX_BROADCAST_WINDOWS), "key")
            .where(F.size("near") >= width)
            .select("doc", F.explode(windows).alias("window")).select("doc", "window.*")
            .join(broadcast_within(grams, MAX_BROADCAST_WINDOWS), "gram")
            .select("doc", "at", "width", "items"))


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row per document with hits: ``doc``, ``spans`` and ``items``.

    ``doc`` holds the id and a hash of the text, so repeated ids stay apart.
    ``spans`` are the hit windows (``at``, ``width``) in order of position,
    ``items`` the ids of the items they come from.
    """
    grams = benchmark_windows(items, window)
    by_gram = grams.groupBy("gram", "width").agg(F.collect_set("item_id").alias("items"))
    words = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("doc"),
                        normal_words(F.col(text)).alias("words"))
    widths = sorted(row["width"] for row in grams.select("width").distinct().collect())  # at most `window` rows
    found = None
    for width in widths:
        hits = window_hits(words, by_gram.where(F.col("width") == width), width)
        found = hits if found is None else found.unionAll(hits)
    if found is None:
        found = words.where(F.lit(False)).select("doc", F.lit(0).alias("at"), F.lit(0).alias("width"),
                                                 F.array().cast("array<bigint>").alias("items"))
    return found.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("at", "width"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def words_hit(spans: Column) -> Column:
    """Number of words inside any of the ``spans`` (in order of position)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        F.greatest(seen["end"], span["at"] + span["width"]).alias("end"),
        (seen["total"] + F.greatest(F.lit(0), span["at"] + span["width"] - F.greatest(seen["end"], span["at"]))
         ).cast("long").alias("total")), lambda seen: seen["total"])


def mark_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """Add ``hit_spans``, ``hit_items``, ``n_words`` and ``n_hit`` to every document.

    Documents without words, with null texts or without hits get empty lists
    and zero hits; so do all documents when the benchmark is empty.  Columns
    that already have the added names are replaced.
    """
    hits = benchmark_hits(docs, items, doc_id, text, window).select(
        F.col("doc.id").alias("_id"), F.col("doc.text").alias("_text"), F.col("spans").alias("_spans"),
        F.col("items").alias("_items"))
    # Counted before the join: a caller that needs no text then shuffles none.
    counted = docs.withColumns({"n_words": F.size(normal_words(F.col(text))).cast("long"),
                                "_hash": F.xxhash64(text)})
    item_type = items.schema["item_id"].dataType.simpleString()
    joined = counted.join(hits, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")), "left")
    return joined.withColumns({
        "hit_spans": F.coalesce("_spans", F.array().cast("array<struct<at:int,width:int>>")),
        "hit_items": F.coalesce("_items", F.array().cast(f"array<{item_type}>")),
    }).withColumn("n_hit", words_hit(F.col("hit_spans"))).drop("_id", "_text", "_spans", "_items", "_hash")


def remove_hits(text: Column, spans: Column) -> Column:
    """``text`` without the words of ``spans`` and the separators before them."""
    word = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
    parts = F.regexp_extract_all(text, F.lit(f"(?s)(?:.*?{word})|.+"), F.lit(0))
    return F.array_join(F.filter(parts, lambda part, i: ~F.exists(
        spans, lambda span: (i >= span["at"]) & (i < span["at"] + span["width"]))), "")
