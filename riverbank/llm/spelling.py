"""Spelling variants: rare words that are one edit away from a much more frequent one.

A word becomes a vector of letter counts.  One replaced letter moves it by two
in L1 distance, one letter more or less by one, so the partners of a word lie
in a small ball among the words of its own length and of the two next to it.
K-d trees over the vectors find them: boxes farther away than the radius are
passed over, and the order of the letters decides about what is left.  Large
lengths are cut into cells by the upper levels of such a tree, one task each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm.columns import ascii_lower, split_words
from riverbank.llm.storage import stored

NOT_LETTERS = "[^A-Za-z\\u00C0-\\u00FF]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word is taken for a variant of one at least this many times as frequent.
TIMES_AS_FREQUENT = 5
#: Letters are counted in this many classes by code point; sharing a class never adds to a distance.
CLASSES = 32
#: Counts above this are cut, which never adds to a distance either.
MAX_LETTERS = 100
#: Words of a length beyond which it is cut into cells, and words that the cuts are fitted on.
CELL_WORDS, SAMPLE_WORDS = 10_000, 50_000
#: Words in a leaf of a tree, and comparisons that are held at a time.
LEAF_WORDS, COMPARED = 48, 200_000
#: Difference in length -> greatest distance of two words one edit apart.
RADIUS = {-1: 1, 0: 2, 1: 1}


@dataclass
class Box:
    """A part of a k-d tree: all vectors between two corners, either split further or listed."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    parts: list[Box] = field(default_factory=list)
    number: int = 0


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view("u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Letter counts of words of one length, a row each."""
    at = np.arange(len(codes))[:, None] * CLASSES + codes % CLASSES
    counts = np.bincount(at.ravel(), minlength=len(codes) * CLASSES).reshape(-1, CLASSES)
    return np.minimum(counts, MAX_LETTERS).astype("i1")


def grow(vectors: np.ndarray, leaf: int, region: tuple[np.ndarray, np.ndarray] | None = None) -> Box:
    """A tree with at most ``leaf`` vectors in each box, equal ones aside.

    Boxes close tightly around their vectors.  With a ``region`` they divide
    all of it instead, so that vectors not seen here have a place too.
    """
    def split(members: np.ndarray, low: np.ndarray, high: np.ndarray) -> Box:
        here = vectors[members]
        if not region:
            low, high = here.min(0), here.max(0)
        box = Box(low, high, members)
        if len(members) > leaf:
            axis = int(here.std(0).argmax())
            values = here[:, axis]
            cut = min(int(np.median(values)), int(values.max()) - 1)
            if cut >= values.min():
                below, above = high.copy(), low.copy()
                below[axis], above[axis] = cut, cut + 1
                box.parts = [split(members[values <= cut], low, below), split(members[values > cut], above, high)]
        return box

    root = split(np.arange(len(vectors)), *(region or (None, None)))
    for number, box in enumerate(leaves(root)):
        box.number = number
    return root


def leaves(box: Box) -> Iterator[Box]:
    if not box.parts:
        yield box
    for part in box.parts:
        yield from leaves(part)


def reached(box: Box, vectors: np.ndarray, chosen: np.ndarray, radius: int) -> Iterator[tuple[Box, np.ndarray]]:
    """The leaves within ``radius`` of any of the chosen vectors, with those vectors."""
    here = vectors[chosen]
    gap = np.maximum(box.low - here, 0) + np.maximum(here - box.high, 0)
    chosen = chosen[gap.sum(1) <= radius]
    if len(chosen) and not box.parts:
        yield box, chosen
    elif len(chosen):
        for part in box.parts:
            yield from reached(part, vectors, chosen, radius)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each pair of rows differs by exactly one letter replaced, inserted or deleted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    head = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return head + tail >= short.shape[1]


def near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """For the words sent to a cell: how many of its own words are one edit away, and the most frequent of them."""
    own = rows[rows["home"]].sort_values(["n", "word"], ascending=[False, True])
    found = []
    if len(own):
        own_letters, own_words, own_n = letters(own["word"].tolist()), own["word"].to_numpy(), own["n"].to_numpy()
        own_counts = letter_counts(own_letters)
        tree = grow(own_counts, LEAF_WORDS)
        for length, group in rows.groupby(rows["word"].str.len()):
            words = group["word"].to_numpy()
            codes = letters(words.tolist())
            counts, radius = letter_counts(codes), RADIUS[length - own_letters.shape[1]]
            n_near, best = np.zeros(len(words), "i8"), np.full(len(words), len(own))
            for box, chosen in reached(tree, counts, np.arange(len(words)), radius):
                members = own_counts[box.members]
                step = max(1, COMPARED // len(members))
                for at in range(0, len(chosen), step):
                    some = chosen[at:at + step]
                    distance = np.abs(counts[some][:, None] - members[None]).sum(2, dtype="i2")
                    i, j = np.nonzero(distance <= radius)
                    i, j = some[i], box.members[j]
                    right = one_edit(codes[i], own_letters[j])
                    np.add.at(n_near, i[right], 1)
                    np.minimum.at(best, i[right], j[right])
            hit = np.flatnonzero(n_near)
            found.append(pd.DataFrame({"word": words[hit], "n_near": n_near[hit],
                                       "best_n": own_n[best[hit]], "best": own_words[best[hit]]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["word", "n_near", "best_n", "best"], dtype=object)


def fit_cells(words: DataFrame) -> dict[int, Box]:
    """The upper levels of the trees of frequent lengths, fitted on a bounded sample of their words."""
    sizes = {row.length: row["count"] for row in
             words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > CELL_WORDS).collect()}
    if not sizes:
        return {}
    share = sum(sizes.values()) // SAMPLE_WORDS + 1
    sample = (words.where(F.length("word").isin(list(sizes)) & (F.pmod(F.xxhash64("word"), F.lit(share)) == 0))
              .select("word").toPandas()["word"])
    whole = np.zeros(CLASSES, "i1"), np.full(CLASSES, MAX_LETTERS, "i1")
    return {length: grow(letter_counts(letters(group.tolist())), len(group) * CELL_WORDS // sizes[length] + 1, whole)
            for length, group in sample.groupby(sample.str.len())}


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` and the most frequent near word (``best``, ``best_n``) of each ``word`` that has one."""
    cells = fit_cells(words)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send each word to its own cell, and to all others that may hold words near it."""
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                words, n = group["word"].to_numpy(), group["n"].to_numpy()
                counts = letter_counts(letters(words.tolist()))
                everything = np.arange(len(group))
                for change, radius in RADIUS.items():
                    target = int(length) + change
                    tree = cells.get(target)
                    for box, chosen in reached(tree, counts, everything, radius) if tree else [(None, everything)]:
                        home = change == 0 and (
                            (counts[chosen] >= box.low) & (counts[chosen] <= box.high)).all(1) if box else change == 0
                        yield pd.DataFrame({"word": words[chosen], "n": n[chosen], "length": target,
                                            "cell": box.number if box else 0, "home": home})

    placed = words.select("word", "n").mapInPandas(places, "word string, n long, length int, cell int, home boolean")
    found = placed.groupBy("length", "cell").applyInPandas(near_in_cell, "word string, n_near long, best_n long, best string")
    return (found.groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("top"))
            .select("word", "n_near", F.col("top.best").alias("best"), (-F.col("top.less")).alias("best_n")))


def follow(links: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to by way of ``form``, as ``root``.

    Every round doubles the steps taken.  Each step leads to a word several
    times as frequent, so there are few.
    """
    roots = stored(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(on, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                       "spelling-roots")


def group_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """All words of ``text`` with at least 6 letters and 5 occurrences, and the word that each is a variant of.

    Words are runs of Latin letters; A-Z count as a-z, accented letters as
    they are.  Two words are near if one replaced, inserted or deleted letter
    tells them apart.

    * ``n``: occurrences; ``n_near``: number of near words.
    * ``form``: the most frequent near word (of equals the first in code-point order) if it is at
      least five times as frequent, with its count ``form_n``; otherwise null.
    * ``root``: the last word reached by going from form to form; the word itself if it has none.

    Null and empty texts have no words, and tables without words give no rows.
    """
    letters_only = F.explode(split_words(ascii_lower(F.col(text)), NOT_LETTERS)).alias("word")
    words = stored(docs.select(letters_only).where(F.length("word") >= MIN_LENGTH).groupBy("word")
                   .agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT), "spelling-words")
    frequent = F.col("best_n") >= TIMES_AS_FREQUENT * F.col("n")
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(frequent, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best_n")).alias("form_n")), "spelling-forms")
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
