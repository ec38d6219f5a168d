"""Removal of passages that repeat across documents, by sorting suffixes.

Every run of ``length`` bytes contains an anchor: the eight bytes that rank
lowest among all in the run.  Equal runs have equal anchors, so only suffixes
around anchors are sorted, not those at every byte.  Splitters sampled from the
corpus cut the anchors into ranges by their leading bytes; each range is
sorted on its own, eight bytes at a time and only among suffixes still equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 50
ANCHOR = 8
#: Texts are cut into pieces of so many bytes, which overlap by ``LENGTH - 1``.
PIECE = 1 << 21
#: Bytes of text for each range of suffixes.
RANGE_BYTES = 1 << 21
#: About so much text, or a thousandth if that is more, is sampled for the splitters.
SAMPLE_BYTES = 1 << 24
#: A run reaches at least so far past one end of its anchor.
SIDE = (LENGTH - ANCHOR) // 2
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of ``data`` as one big-endian number; a view, not a copy."""
    return np.ndarray(max(len(data) - 7, 0), ">u8", np.ascontiguousarray(data), strides=(1,))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places ``start, start + 1, ...`` of every run, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def anchored_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the runs of ``LENGTH`` bytes at ``starts`` (ascending) by their anchor.

    Returns the first start of each group, the number of runs in it, the
    anchor's place and its bytes as a number.
    """
    words = words_at(data).astype(np.uint64)
    rank = words * MIX
    rank ^= rank >> np.uint64(29)
    rank = (rank * MIX) >> np.uint64(24) << np.uint64(24) | np.arange(len(words), dtype=np.uint64)
    reach, least = 1, rank
    width = LENGTH - ANCHOR + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (width - reach)], least[width - reach:])
    at = (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1))))
    return starts[first], np.diff(np.append(first, len(starts))), at[first], words[at[first]]


def pieces_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts laid end to end: bytes, the starts of whole runs, and each start's document and place in it."""
    held: list[tuple[int, int, bytes]] = []

    def lay() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
        lengths = np.array([len(part) for _, _, part in held])
        runs, offsets = lengths - LENGTH + 1, np.cumsum(lengths) - lengths
        starts = ragged(offsets, runs)
        shift = np.array([place for _, place, _ in held]) - offsets
        return data, starts, np.repeat([doc for doc, _, _ in held], runs), starts + np.repeat(shift, runs)

    size = 0
    for frame in frames:
        for doc, text in zip(frame["row"], frame["text"]):
            data = text.encode()
            for at in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
                held.append((doc, at, data[at:at + PIECE + LENGTH - 1]))
                size += len(held[-1][2])
                if size >= PIECE:
                    yield lay()
                    held, size = [], 0
    if held:
        yield lay()


def equal_groups(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort runs of ``LENGTH`` bytes and find the equal ones.

    Eight bytes decide at a time, and only runs that are equal so far go on,
    as in a multikey quicksort.  Returns the runs that have equals, and their
    groups, in ascending order of group.
    """
    words = words_at(data)
    kept, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in [*range(0, LENGTH - 7, 8), LENGTH - 8]:
        digit = words[starts[kept] + at].astype(np.uint64)
        order = np.lexsort((digit, group))
        kept, group, digit = kept[order], group[order], digit[order]
        new = np.ones(len(kept), bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        kept, group = kept[~alone], group[~alone]
    return kept, group


def mixed(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ words) * MIX
    return hashes ^ hashes >> np.uint64(29)


def side_by_side(words: np.ndarray, at: np.ndarray, sizes: np.ndarray, *before: np.ndarray,
                 ties: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal stretches of bytes next to each other, and which of them equal the one before.

    ``before`` are keys that the order follows first; ``ties`` orders equal
    stretches.  A hash only steers the order: whether two are equal is decided
    by their bytes.
    """
    steps = range(0, 2 * LENGTH - ANCHOR, 8)
    hashes = sizes.astype(np.uint64)
    for step in steps:
        hashes = mixed(hashes, words[at + np.minimum(step, sizes - 8)].astype(np.uint64))
    order = np.lexsort([*([] if ties is None else [ties]), hashes, *before])
    hashes, sizes, at = hashes[order], sizes[order], at[order]
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (sizes[1:] == sizes[:-1])) + 1
    for step in steps:
        shift = np.minimum(step, sizes[again] - 8)
        again = again[words[at[again] + shift] == words[at[again - 1] + shift]]
    equal = np.zeros(len(order), bool)
    equal[again] = True
    return order, equal


def side_hash(words: np.ndarray, anchor: np.ndarray, sign: int) -> np.ndarray:
    """Hash of the ``SIDE + 8`` bytes from the anchor on (``sign`` 1), or up to its end (-1)."""
    hashes = words[anchor].astype(np.uint64)
    for step in (8, 16, SIDE):
        hashes = mixed(hashes, words[anchor + sign * step].astype(np.uint64))
    return hashes


def shared(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    equal = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order] = np.append(equal, False) | np.append(False, equal)
    return out


def into_ranges(data: np.ndarray, splitters: np.ndarray, first: np.ndarray, runs: np.ndarray, anchor: np.ndarray,
                lead: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Range of every group of runs, with its first start, number of runs and anchor.

    An anchor so frequent that it fills several ranges is dealt over them by
    the bytes beside it: those after it for runs that reach ``SIDE`` bytes
    past it, those before it for the others.
    """
    low, high = (np.searchsorted(splitters, lead >> np.uint64(12), side) for side in ("left", "right"))
    heavy = high - low > 1
    if not heavy.any():
        return high, first, runs, anchor
    words, parts = words_at(data), [(high[~heavy], first[~heavy], runs[~heavy], anchor[~heavy])]
    first, runs, anchor, low, wide = first[heavy], runs[heavy], anchor[heavy], low[heavy], (high - low)[heavy]
    early = np.clip(anchor - SIDE - first, 0, runs)
    for sign, begin, count in ((-1, first, early), (1, first + early, runs - early)):
        some = count > 0
        spread = (side_hash(words, anchor[some], sign) >> np.uint64(20)).astype(np.int64) % wide[some]
        parts.append((low[some] + 1 + spread, begin[some], count[some], anchor[some]))
    return tuple(np.concatenate(columns) for columns in zip(*parts))


RECORD = np.dtype([("row", "<i8"), ("place", "<u4"), ("runs", "u1"), ("anchor", "u1"), ("again", "?")])
#: The same where several texts share a ``row``: ``twin`` tells them apart.
TWIN_RECORD = np.dtype([*RECORD.descr, ("twin", "<u4")])


def hits_in_range(data: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Record and place of every run that a smaller document also has, and how many follow at once."""
    words, row = words_at(data), records["row"]
    runs, place = records["runs"].astype(np.int64), records["place"].astype(np.int64)
    sizes = runs + LENGTH - 1
    offsets = np.cumsum(sizes * ~records["again"]) - sizes
    # Of equal surroundings only those in the smallest document have to be compared further.
    order, again = side_by_side(words, offsets, sizes, ties=row)
    heads = np.flatnonzero(~again)
    copied = row[order] > np.repeat(row[order][heads], np.diff(np.append(heads, len(order))))
    whole, rest = order[copied], order[~copied]
    # A run reaches SIDE bytes past its anchor on one side at least, so it has no equal unless these recur.
    anchor = offsets[rest] + records["anchor"][rest]
    early = np.clip(anchor - SIDE - offsets[rest], 0, runs[rest])
    starts, record = [], []
    for sign, begin, count in ((-1, offsets[rest], early), (1, offsets[rest] + early, runs[rest] - early)):
        some = np.flatnonzero(count)
        some = some[shared(side_hash(words, anchor[some], sign))]
        starts.append(ragged(begin[some], count[some]))
        record.append(np.repeat(rest[some], count[some]))
    starts, record = np.concatenate(starts), np.concatenate(record)
    kept, group = equal_groups(data, starts)
    edge = np.flatnonzero(np.diff(group, prepend=-1))
    owner = row[record[kept]]
    least = np.repeat(np.minimum.reduceat(owner, edge) if len(edge) else edge, np.diff(np.append(edge, len(kept))))
    hit = kept[owner > least]
    return (np.concatenate([whole, record[hit]]),
            np.concatenate([place[whole], place[record[hit]] + starts[hit] - offsets[record[hit]]]),
            np.concatenate([runs[whole], np.ones(len(hit), np.int64)]))


def repeated_runs(docs: DataFrame, twins: bool = False) -> DataFrame:
    """``row``, ``twin``, ``start`` and ``stop`` of bytes covered by runs that also start in a smaller ``row``.

    ``docs`` has ``row`` (a long that orders the documents), ``twin`` and
    ``text``.  ``twins`` says whether ``twin`` is ever other than zero.
    """
    layout = TWIN_RECORD if twins else RECORD
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = int(size // RANGE_BYTES) + 1

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for data, starts, _, _ in pieces_of(frames):
            yield pd.DataFrame({"lead": (anchored_runs(data, starts)[3][::7] >> np.uint64(12)).astype(np.int64)})

    share = max(1, min(size // SAMPLE_BYTES, 1000))
    leads = docs.where(F.pmod(F.xxhash64("row"), F.lit(share)) == 0).mapInPandas(sample, "lead long")
    cuts = leads.approxQuantile("lead", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splitters = np.sort(np.array(cuts or [], float)).astype(np.uint64)

    # Some text that primes the compressor; it affects the size of what is shuffled and nothing else.
    common = " ".join(["", *(each[0] for each in docs.where(F.octet_length("text") >= LENGTH)
                             .select(F.substring("text", 1, 2000)).limit(64).collect())]).encode().ljust(LENGTH)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        primer = zstandard.ZstdCompressionDict(common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primer.precompute_compress(level=5)
        pack, pack_records = zstandard.ZstdCompressor(level=5, dict_data=primer), zstandard.ZstdCompressor(level=1)
        keys: list[tuple[int, int]] = []  # row and twin of every text of this task

        def counted() -> Iterator[pd.DataFrame]:
            for frame in frames:
                first = len(keys)
                keys.extend(zip(frame["row"], frame["twin"]))
                yield frame.assign(row=range(first, len(keys)))

        for data, starts, docs_at, places in pieces_of(counted()):
            if not len(starts):
                continue
            bucket, first, runs, anchor = into_ranges(data, splitters, *anchored_runs(data, starts))
            words, at = words_at(data), np.searchsorted(starts, first)
            order, again = side_by_side(words, first, runs + LENGTH - 1, words[anchor] >> np.uint64(32), bucket)
            again[1:] &= bucket[order][1:] == bucket[order][:-1]
            records = np.empty(len(order), layout)
            row, twin = np.array(keys, "i8")[docs_at[at]].T
            columns = {"row": row, "place": places[at], "runs": runs, "anchor": anchor - first} | ({"twin": twin} if twins else {})
            for name, column in columns.items():
                records[name] = column[order]
            records["again"] = again
            edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            rows = []
            for a, b in zip(edges, edges[1:]):
                own = order[a:b][~again[a:b]]
                near = data[ragged(first[own], runs[own] + LENGTH - 1)]
                rows.append((bucket[order[a]], pack.compress(near.tobytes()), pack_records.compress(records[a:b].tobytes())))
            yield pd.DataFrame(rows, columns=["range", "near", "records"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        primer = zstandard.ZstdCompressionDict(common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        near = b"".join(map(zstandard.ZstdDecompressor(dict_data=primer).decompress, frame["near"]))
        records = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, frame["records"])), layout)
        record, place, runs = hits_in_range(np.frombuffer(near, np.uint8), records)
        row, twin = records["row"][record], records["twin"][record] if twins else np.zeros(len(record), "u4")
        order = np.lexsort((place, twin, row))
        row, twin, place, stop = row[order], twin[order], place[order], (place + runs)[order]
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (twin[1:] != twin[:-1]) | (place[1:] > stop[:-1]))[:len(row)])
        last = np.append(first[1:], len(row))[:len(first)] - 1
        return pd.DataFrame({"row": row[first], "twin": twin[first], "start": place[first], "stop": stop[last] + LENGTH - 1})

    dealt = docs.where(F.octet_length("text") >= LENGTH).mapInPandas(deal, "range int, near binary, records binary")
    return dealt.groupBy("range").applyInPandas(compare, "row long, twin long, start long, stop long")


def with_twins(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Add ``twin``, which numbers the different texts of a ``row``, and tell whether any row has several.

    Mostly none has; then only the ids are looked at.
    """
    shared = rows.groupBy("row").count().where("count > 1").select("row")
    if shared.isEmpty():
        return rows.withColumn("twin", F.lit(0).cast("long")), False
    numbered = (rows.join(shared, "row", "left_semi").select("row", F.xxhash64("text").alias("hash")).distinct()
                .withColumn("twin", F.row_number().over(Window.partitionBy("row").orderBy("hash")).cast("long")))
    return (rows.withColumn("hash", F.xxhash64("text")).join(numbered, ["row", "hash"], "left")
            .withColumn("twin", F.coalesce("twin", F.lit(0))).drop("hash")), True


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of every text.

    A byte is removed if a run of ``LENGTH`` bytes over it also starts in a
    document with a smaller id.  Null texts are empty.  Texts with equal ids
    take nothing from each other, and each is cut by itself; a null id comes
    before all others.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id), F.lit(-(1 << 63))).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows, twins = with_twins(rows)
    # A constant twin among the keys would cost the spans a second shuffle.
    keys = ["row", "twin"] if twins else ["row"]
    spans = repeated_runs(rows, twins).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs"))
    joined = rows.join(spans, keys, "left")

    @F.pandas_udf("n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")
    def cut(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in frames:
            out = []
            for each, found in zip(texts, runs):
                data, spans, kept, at = each.encode(), [], [], 0
                for run in found if found is not None else []:
                    if spans and run["start"] <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(spans[-1]["stop"], run["stop"])
                    else:
                        spans.append(dict(run))
                for span in spans:
                    kept.append(data[at:span["start"]])
                    at = span["stop"]
                out.append((len(data), spans, b"".join([*kept, data[at:]])))
            yield pd.DataFrame(out, columns=["n_bytes", "spans", "kept"])

    return joined.select("doc_id", cut("text", "runs").alias("cut")).select("doc_id", "cut.*")
