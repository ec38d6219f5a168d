"""SentencePiece encoding and decoding with a given BPE vocabulary file.

Spaces become markers, and no piece of such a vocabulary goes on from a letter
into the next marker.  A text is therefore a row of marked words that can be
segmented one by one: each task keeps a table of the distinct marked words it
has met, segments every new one once, and joins the ids back by position.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
#: Markers, here still spaces, with the word behind them, those without one, and line breaks.
MARKED_WORDS = re.compile(" *[^ \n]+| +|\n")
#: Words whose ids a task remembers at a time.
REMEMBERED_WORDS = 200_000
#: Words up to these lengths are segmented side by side, longer ones alone and without being remembered.
SIDE_BY_SIDE = (10, 16, 32)
#: Texts that a task has in work at a time.
TEXTS = 1000
NEVER = np.iinfo("i4").max


@dataclass
class Pieces:
    """A vocabulary whose merges rank by score, with ids of single bytes for all other characters.

    ``surfaces`` holds the bytes that each id stands for, none for control ids.
    """

    ranks: dict[str, tuple[float, int]]
    byte_ids: list[int]
    surfaces: list[bytes]
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Pieces:
        """Read a model file from any path Spark can read.

        Raises ValueError for models that normalise texts, lack byte pieces,
        or hold pieces that go on from a letter into a marker or hold line breaks.
        """
        model = SentencePieceProcessor(model_proto=bytes(spark.read.format("binaryFile").load(path).first().content))
        ids = range(len(model))
        names = [model.id_to_piece(i) for i in ids]
        bytes_of = {int(names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if len(bytes_of) < 256 or model.normalize(" ﬁ  a ") != f"{MARKER * 2}ﬁ{MARKER * 2}a{MARKER}":
            raise ValueError(f"{path}: only models with byte pieces and without normalisation are supported")
        if any(re.search(f"[^{MARKER}]{MARKER}|\n", names[i]) for i in plain):
            raise ValueError(f"{path}: pieces cross word markers")
        surfaces = [b""] * len(ids)
        for i in plain:
            surfaces[i] = names[i].replace(MARKER, " ").encode()
        for value, i in bytes_of.items():
            surfaces[i] = bytes([value])
        surfaces[model.unk_id()] = " ⁇ ".encode()
        return cls({names[i].replace(MARKER, " "): (-model.get_score(i), i) for i in plain}, [bytes_of[b] for b in range(256)],
                   surfaces, model.eos_id())

    @cached_property
    def characters(self) -> np.ndarray:
        """The id of each code point, -1 for those without a piece of their own."""
        table = np.full(0x110000, -1, "i4")
        for name, (_, i) in self.ranks.items():
            if len(name) == 1:
                table[ord(name)] = i
        return table

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring ids that form a piece: both ids as one ascending number, the rank, and the piece's id."""
        found = sorted((self.ranks[name[:cut]][1] << 32 | self.ranks[name[cut:]][1], score, i)
                       for name, (score, i) in self.ranks.items() for cut in range(1, len(name))
                       if name[:cut] in self.ranks and name[cut:] in self.ranks)
        keys, scores, ids = map(np.array, zip(*found))
        return keys, np.unique(scores, return_inverse=True)[1].astype("i4"), ids.astype("i4")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that two ids form; NEVER if there is none."""
        keys, ranks, ids = self.pairs
        wanted = left.astype("i8") << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], NEVER), ids[at]

    def segment_all(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each marked word as packed 32-bit integers; short words take each of their merges together."""
        found: dict[str, bytes] = {}
        shortest = 0
        for longest in SIDE_BY_SIDE:
            group = [word for word in words if shortest < len(word) <= longest]
            shortest = longest
            if group:
                inside = np.arange(longest) < np.array([len(word) for word in group])[:, None]
                codes = np.array(group, f"U{longest}").view("u4").reshape(len(group), longest)
                ids = np.where(inside, self.characters[codes], -1)
                known = ((ids >= 0) == inside).all(1)
                found |= zip([group[i] for i in np.flatnonzero(known)], self._merged(ids[known]))
        return found | {word: self.segment(word) for word in words if word not in found}

    def _merged(self, ids: np.ndarray) -> list[bytes]:
        """Merge the best pair of every row, the leftmost of equals, until no row has any; -1 fills up rows."""
        done: list[bytes] = [b""] * len(ids)
        rows = np.arange(len(ids))
        ranks, _ = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            place = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), int)
            going = ranks[np.arange(len(rows)), place] < NEVER if ranks.shape[1] else np.zeros(len(rows), bool)
            ended = ids[~going]
            packed, ends = ended[ended >= 0].astype("<i4").tobytes(), 4 * (ended >= 0).sum(1).cumsum()
            for row, start, end in zip(rows[~going].tolist(), [0, *ends.tolist()], ends.tolist()):
                done[row] = packed[start:end]
            rows, ids, ranks, place = rows[going], ids[going], ranks[going], place[going, None]
            everyone, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            at = place[:, 0]
            _, merged = self._rank(ids[everyone, at], ids[everyone, at + 1])
            ids = np.take_along_axis(ids, columns + (columns > place), 1)
            ids[everyone, at] = merged
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= place), 1)
            for shift in (-1, 0):
                some = np.flatnonzero((at + shift >= 0) & (at + shift < ranks.shape[1]))
                left = at[some] + shift
                ranks[some, left] = self._rank(ids[some, left], ids[some, left + 1])[0]
        return done

    def segment(self, word: str) -> bytes:
        """Packed ids of one marked word: the neighbours that form the best piece merge first, from the left."""
        parts: list[str] = list(word)
        after = [*range(1, len(parts)), -1]
        before = list(range(-1, len(parts) - 1))
        ranks, open_pairs = self.ranks, []

        def note(i: int, j: int) -> None:
            found = ranks.get(parts[i] + parts[j])
            if found:
                open_pairs.append((found[0], i, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            note(i, i + 1)
        heapq.heapify(open_pairs)
        while open_pairs:
            _, i, left, right = heapq.heappop(open_pairs)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue  # an earlier merge took one of the two
            parts[i], parts[j] = left + right, ""
            k = after[i] = after[j]
            fresh = len(open_pairs)
            if k >= 0:
                before[k] = i
                note(i, k)
            if before[i] >= 0:
                note(before[i], i)
            added = open_pairs[fresh:]
            del open_pairs[fresh:]
            for pair in added:
                heapq.heappush(open_pairs, pair)
        ids: list[int] = []
        for part in parts:
            if part in ranks:
                ids.append(ranks[part][1])
            elif part:
                ids += [self.byte_ids[b] for b in part.encode()]
        return np.array(ids, "<i4").tobytes()


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", end: bool = True) -> DataFrame:
    """Set ``ids``: the piece ids of each text, followed by the end id if ``end`` is set.

    Null and empty texts have no other ids.  A column named ``ids`` is replaced.
    """
    last = np.array([pieces.end_id] if end else [], "<i4").tobytes()

    @F.pandas_udf("array<int>")
    def segmented(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, bytes] = {}
        for texts in batches:
            for at in range(0, len(texts), TEXTS):
                # A space may stand for the marker until the end: texts then take half the memory.
                split = [MARKED_WORDS.findall(f" {each}".replace(MARKER, " ")) if each else []
                         for each in texts.iloc[at:at + TEXTS]]
                met = {word for words in split for word in words if len(word) <= SIDE_BY_SIDE[-1]}
                if len(known) + len(met) > REMEMBERED_WORDS:
                    known.clear()
                known |= pieces.segment_all([word for word in met if word not in known])
                yield pd.Series([np.frombuffer(b"".join([known.get(word) or pieces.segment(word) for word in words]) + last, "<i4")
                                 for words in split], dtype=object)

    return docs.withColumn("ids", segmented(F.col(text)))


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text that ``ids`` stand for, without the space that encoding puts before it; empty for null.

    Control ids stand for nothing; bytes that form no character become U+FFFD.
    """
    @F.pandas_udf("string")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        surfaces = pieces.surfaces
        for rows in batches:
            for at in range(0, len(rows), TEXTS):
                yield pd.Series([
                    b"".join(map(surfaces.__getitem__, row.tolist())).removeprefix(b" ").decode("utf-8", "replace")
                    if row is not None else "" for row in rows.iloc[at:at + TEXTS]], dtype=object)

    return joined(ids)
