"""Near-duplicate groups by SimHash fingerprints.

A text's 64-bit fingerprint holds, for each bit, the majority over the hashes
of its word shingles.  Texts whose fingerprints differ in few bits are linked,
and linked texts form groups.  Pairs to compare are found by exact matches on
parts of the fingerprint; the comparison itself runs over bit planes, one
machine word covering many pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm.components import connected_components
from riverbank.llm.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints are cut into so many blocks; two within ``MAX_BITS`` agree in at least the rest.
BLOCKS = 6
#: Fingerprints compared in one piece; larger candidate buckets are cut into pairs of pieces.
PIECE = 4096
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: words split at ASCII white space, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (a long with the 64 bits); null and empty texts get 0."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text)))


def bit_planes(values: np.ndarray) -> list[int]:
    """The 64 bit planes of ``values``, each one integer with a bit per value."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return [int.from_bytes(np.packbits(bits[:, k], bitorder="little").tobytes(), "little") for k in range(64)]


def within(planes: list[int], shift: int, pairs: int, max_bits: int) -> int:
    """Which values lie within ``max_bits`` of the value ``shift`` places later.

    ``pairs`` has a bit for every pair to compare.  A carry-save counter of
    few planes counts the differing bits of all pairs together, and the
    comparison ends as soon as every pair has passed the limit.
    """
    counter = [0] * max_bits.bit_length()
    # Start so that the counter overflows exactly when the limit is passed.
    spare = (1 << len(counter)) - 1 - max_bits
    counter = [pairs if spare >> k & 1 else 0 for k in range(len(counter))]
    near = pairs
    for plane in planes:
        carry = (plane ^ (plane >> shift)) & near
        for k, held in enumerate(counter):
            counter[k], carry = held ^ carry, held & carry
        near &= ~carry
        if not near:
            break
    return near


def spanning_links(values: np.ndarray, sizes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join all values of a bucket that are linked, directly or in steps.

    ``values`` lists the buckets one after another, the largest first.  Every
    pair inside a bucket is compared; links within an already joined group
    are left out, so there are fewer links than values.
    """
    root = np.arange(len(values))
    left, right = [], []
    ends = np.cumsum(sizes)
    bucket_start, bucket_end = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
    planes = bit_planes(values)
    held = len(values)
    for shift in range(1, int(sizes.max(initial=0))):
        count = int(sizes[sizes > shift].sum())
        if count < held * 3 // 4:  # smaller buckets are done
            held, mask = count, (1 << count) - 1
            planes = [plane & mask for plane in planes]
        inside = np.arange(count) + shift < bucket_end[:count]
        pairs = int.from_bytes(np.packbits(inside, bitorder="little").tobytes(), "little")
        near = within(planes, shift, pairs, max_bits)
        if not near:
            continue
        bits = np.frombuffer(near.to_bytes((count + 7) // 8, "little"), np.uint8)
        at = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
        at = at[root[at] != root[at + shift]]
        for a, b in zip(at.tolist(), (at + shift).tolist()):
            low, high = sorted((root[a], root[b]))
            if low != high:
                group = root[bucket_start[a]:bucket_end[a]]
                group[group == high] = low
                left.append(a)
                right.append(b)
    return values[np.array(left, int)], values[np.array(right, int)]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits``.

    Two such values agree in ``blocks - max_bits`` of ``blocks`` parts, so
    they meet in the bucket of those parts.  Buckets of more than ``PIECE``
    values are cut into pieces that are compared pair by pair.
    """
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [np.uint64(sum(kept)).astype(np.int64).item() for kept in combinations(parts, blocks - max_bits)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])).alias("way", "key"))
    sizes = (keyed.groupBy("way", "key").count().where("count > 1")
             .select("way", "key", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")))
    piece = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: F.struct(
        F.least(piece, other).alias("first"), F.greatest(piece, other).alias("second")))
    buckets = (keyed.join(sizes, ["way", "key"])
               .select("way", "key", "fingerprint", F.explode(pairs).alias("pair"))
               .groupBy("way", "key", "pair").agg(F.collect_list("fingerprint").alias("values")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lists = sorted(batch["values"], key=len, reverse=True)
            if lists:
                a, b = spanning_links(np.concatenate(lists).astype(np.int64).view(np.uint64),
                                      np.array([len(each) for each in lists]), max_bits)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return buckets.select("values").mapInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the least id among all documents reachable over links,
    the document itself included.  Texts without words (null ones too) share
    fingerprint 0 and are linked like any others.  Repeated ids keep their
    rows; a group in which every id is null has a null component.
    """
    prints = stored(add_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text",
                                    shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    joined = connected_components(near_links(least, max_bits))
    grouped = (least.join(joined, least["fingerprint"] == joined["node"], "left")
               .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")))
    ids = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
