"""Byte-pair encoding and decoding with a given vocabulary file.

Short words are merged one by one, each time the neighbours of lowest rank.
The long words of a batch are encoded together.  An index lists, for each
pair of neighbouring symbols that can merge, all its positions in the batch;
merges are applied in ascending rank to all positions of a pair at once, and
each merge updates the lists of the pairs around it.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words whose codes a task remembers at a time.
REMEMBERED_WORDS = 400_000
#: Texts that a task holds as words at a time.
TEXTS = 100
#: Bytes of a word up to which looking through all its pairs is faster than an index of them.
SHORT_WORD = 32
#: Stands for neighbours that do not merge; above every rule.
NO_RULE = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass
class Codec:
    """A byte-level BPE vocabulary with a word-end suffix.

    ``special`` maps strings that stand for one id wherever they occur.
    """

    vocab: dict[str, int]
    merges: list[tuple[str, str]]
    suffix: str
    split: str
    special: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codec:
        """Read a tokenizers JSON file of this kind from any path Spark can read."""
        spec = json.loads(spark.read.text(path, wholetext=True).first()[0])
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        return cls(model["vocab"], merges, model["end_of_word_suffix"], steps[0]["pattern"]["Regex"],
                   {token["content"]: token["id"] for token in spec["added_tokens"]})

    @cached_property
    def rules(self) -> dict[tuple[int, int], int]:
        """(left id, right id) -> a number that sorts by rank and holds the merged id in its lower 32 bits."""
        of = self.vocab
        return {(of[a], of[b]): rank << 32 | of[a + b] for rank, (a, b) in enumerate(self.merges)}

    @cached_property
    def strings(self) -> dict[int, str]:
        return {i: token for token, i in [*self.vocab.items(), *self.special.items()]}

    @cached_property
    def first_ids(self) -> tuple[list[int], list[int]]:
        """Ids of single bytes inside a word and at its end."""
        symbols = byte_symbols()
        return [self.vocab[s] for s in symbols], [self.vocab[s + self.suffix] for s in symbols]

    @cached_property
    def _patterns(self) -> tuple[regex.Pattern, re.Pattern]:
        return regex.compile(self.split), re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def words(self, text: str) -> list[str]:
        """Normalised words of a text; special strings appear as they are."""
        split, special = self._patterns
        out = []
        for k, part in enumerate(special.split(text) if self.special and "<" in text else [text]):
            if k % 2:
                out.append(part)
            elif part:
                # Sigma is lowered letter by letter, without regard to word ends.
                out += split.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        data = [word.encode() for word in words]
        long = iter(self.encode_long([each for each in data if len(each) > SHORT_WORD]))
        return [next(long) if len(each) > SHORT_WORD else self.encode_short(each) for each in data]

    def encode_short(self, data: bytes) -> list[int]:
        """The ids of one word, given as UTF-8; the time grows with the square of its length."""
        inner, last = self.first_ids
        rule_of = self.rules.get
        ids = [inner[b] for b in data]
        ids[-1] = last[data[-1]]
        rules = [rule_of(pair, NO_RULE) for pair in zip(ids, ids[1:])]
        while rules and (rule := min(rules)) != NO_RULE:
            i = rules.index(rule)
            ids[i] = merged = rule & 0xFFFFFFFF
            del ids[i + 1], rules[i]
            if i:
                rules[i - 1] = rule_of((ids[i - 1], merged), NO_RULE)
            if i < len(rules):
                rules[i] = rule_of((merged, ids[i + 1]), NO_RULE)
        return ids

    def encode_long(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word, given as UTF-8, by an index over all of them."""
        inner, last = self.first_ids
        symbols: list[int] = []
        after: list[int] = []
        starts = []
        for data in words:
            starts.append(len(symbols))
            symbols += [inner[b] for b in data[:-1]]
            symbols.append(last[data[-1]])
            after += range(starts[-1] + 1, len(symbols))
            after.append(-1)
        before = [-1] * len(symbols)
        for i, j in enumerate(after):
            if j >= 0:
                before[j] = i
        rules, places, active = self.rules, {}, []

        def note(i: int, j: int) -> None:
            rule = rules.get((symbols[i], symbols[j]))
            if rule is not None:
                if rule not in places:
                    places[rule] = []
                    heapq.heappush(active, rule)
                places[rule].append((i, symbols[i], symbols[j]))

        for i, j in enumerate(after):
            if j >= 0:
                note(i, j)
        while active:
            rule = heapq.heappop(active)
            merged = rule & 0xFFFFFFFF
            for i, a, b in sorted(places.pop(rule)):
                j = after[i]
                if j < 0 or symbols[i] != a or symbols[j] != b:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = merged, -1
                k = after[i] = after[j]
                after[j] = -1
                if k >= 0:
                    before[k] = i
                    note(i, k)
                if before[i] >= 0:
                    note(before[i], i)
        ends = starts[1:] + [len(symbols)]
        return [[s for s in symbols[a:b] if s >= 0] for a, b in zip(starts, ends)]


def encode(docs: DataFrame, codec: Codec, text: str = "text") -> DataFrame:
    """Add ``ids``: the token ids of each text as packed little-endian 32-bit integers.

    Null and empty texts, and texts of white space only, get empty bytes.
    """
    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, bytes] = {}
        for texts in batches:
            for at in range(0, len(texts), TEXTS):
                split = [codec.words(each or "") for each in texts.iloc[at:at + TEXTS]]
                new = list({word for words in split for word in words if word not in known})
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known.clear()
                    new = list({word for words in split for word in words})
                known.update({special: np.array([i], "<u4").tobytes() for special, i in codec.special.items()})
                new = [word for word in new if word not in codec.special]
                for word, ids in zip(new, codec.encode_words(new)):
                    known[word] = np.array(ids, "<u4").tobytes()
                yield pd.Series([b"".join(map(known.__getitem__, words)) for words in split], dtype=object)

    return docs.withColumn("ids", packed(F.col(text)))


def decode(ids: Column, codec: Codec) -> Column:
    """The token strings of packed ``ids``, joined by spaces; empty for null."""
    strings = codec.strings  # all that tasks need of the codec

    @F.pandas_udf("string")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            for at in range(0, len(rows), TEXTS):
                yield pd.Series([" ".join(map(strings.__getitem__, np.frombuffer(row or b"", "<u4").tolist()))
                                 for row in rows.iloc[at:at + TEXTS]], dtype=object)

    return joined(ids)
