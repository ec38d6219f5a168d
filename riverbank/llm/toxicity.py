"""Toxicity scores by weak supervision.

Many weak voters look at a text: some fire where a certain word occurs, others
where words with a certain beginning, or a writing pattern, make up a
noticeable share of it.  A
generative label model estimates how reliable every voter is, and how far
voters repeat each other; its posterior labels then train a linear classifier
that scores any text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that score at least this much count as toxic.
THRESHOLD = 0.3
#: At most so many labelled texts train the model, chosen by a hash of their ids.
MAX_LABELLED = 20_000
MAX_VOTERS = 400
#: Labelled texts whose features are spread out at a time.
BLOCK_ROWS = 1000
#: The features that tell whether a voter fired; those between them hold its share.
FIRED = slice(0, None, 2)
#: A beginning or a pattern fires from this share of all words on.
LEAST_SHARE = 0.01
#: A voter must fire on so many toxic texts, and by so much (log odds) oftener than on others.
LEAST_TEXTS = 5
LEAST_ODDS = 2.0
STEMS = (4, 5, 6, 7)
WORD = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> set[str]:
    """The whole word and its beginnings; a beginning ends in ``*``."""
    return {word, *(word[:n] + "*" for n in STEMS if len(word) >= n)}


def patterns_of(text: str, words: int) -> dict[str, float]:
    """Shares of writing patterns: words in capitals and exclamation marks."""
    return {"CAPITALS": len(re.findall(r"\b[A-Z]{3,}\b", text)) / max(words, 1), "!": text.count("!") / max(words, 1)}


def votes_of(text: str | None, voters: dict[str, int] | None, known: dict[str, list[str]]) -> dict[str, float]:
    """The terms that fire on a text, with their shares; only ``voters``' terms if given.

    ``known`` remembers the terms of words across texts.
    """
    text = text or ""
    counts = Counter(WORD.findall(text.lower()))
    total = sum(counts.values())
    found: Counter[str] = Counter()
    if len(known) > 500_000:
        known.clear()
    for word, count in counts.items():
        terms = known.get(word)
        if terms is None:
            terms = known[word] = [t for t in terms_of(word) if voters is None or t in voters]
        for term in terms:
            found[term] += count
    out = {term: count / total for term, count in found.items()}
    out |= {k: v for k, v in patterns_of(text, total).items() if voters is None or k in voters}
    return {term: share for term, share in out.items() if share >= LEAST_SHARE or term.isalpha() and term.islower()}


@dataclass
class ToxicityModel:
    """Voters with the weights of a linear classifier over their shares."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def features(self, found: dict[str, float]) -> tuple[list[int], list[float]]:
        """Columns and values: one if the voter fires, and its share up to a limit."""
        fired = [(self.voters[term], share) for term, share in found.items()]
        return ([2 * i for i, _ in fired] + [2 * i + 1 for i, _ in fired],
                [1.0] * len(fired) + [min(share / 0.05, 1.0) for _, share in fired])

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null and empty texts score like texts without votes."""
        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[str, list[str]] = {}
            for texts in batches:
                sums = []
                for each in texts:
                    at, values = self.features(votes_of(each, self.voters, known))
                    sums.append(self.bias + float(np.dot(self.weights[at], values)) if at else self.bias)
                yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

        return scores(text)


def choose_voters(texts: DataFrame) -> dict[str, int]:
    """Terms that fire mostly on toxic texts, from ``text`` and ``toxic``."""
    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            counts: Counter[tuple[str, int]] = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts.update((term, toxic) for term in votes_of(text, None, known))
            yield pd.DataFrame([(term, n * toxic, n * (1 - toxic)) for (term, toxic), n in counts.items()],
                               columns=["term", "toxic", "clean"])

    totals = texts.groupBy().agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    chosen = (texts.mapInPandas(votes, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") >= LEAST_TEXTS)
              .withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
              .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(MAX_VOTERS).collect())
    return {row["term"]: i for i, row in enumerate(chosen)}


@dataclass
class Features:
    """The features of labelled texts, packed; only a block of rows is ever spread out."""

    columns: int
    starts: np.ndarray
    at: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def blocks(self, only: slice = slice(None)) -> Iterator[tuple[slice, np.ndarray]]:
        """Rows and their dense features (those columns that ``only`` picks), block by block."""
        for first in range(0, len(self), BLOCK_ROWS):
            rows = slice(first, min(first + BLOCK_ROWS, len(self)))
            here = slice(self.starts[rows.start], self.starts[rows.stop])
            dense = np.zeros((rows.stop - first, self.columns))
            dense[np.repeat(np.arange(len(dense)), np.diff(self.starts[first:rows.stop + 1])), self.at[here]] = self.values[here]
            yield rows, dense[:, only]


def voter_weights(votes: Features, labels: np.ndarray) -> np.ndarray:
    """How much of a vote each voter has: voters that repeat each other share one.

    Repeating is measured within each class, as two good voters also agree
    because both are right.
    """
    size = votes.columns // 2
    shared = np.zeros((size, size))
    for kind in (0, 1):
        of_kind = labels == kind
        total, sums = np.zeros((size, size)), np.zeros(size)
        for rows, fired in votes.blocks(FIRED):
            fired = fired[of_kind[rows]]
            total += fired.T @ fired
            sums += fired.sum(0)
        shared += total - np.outer(sums, sums) / max(of_kind.sum(), 1)
    spread = np.sqrt(np.diag(shared)) + 1e-9
    alike = np.clip(shared / np.outer(spread, spread), 0, 1) ** 2
    np.fill_diagonal(alike, 1)
    return 1 / alike.sum(1)


def label_posteriors(votes: Features, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of the toxic class for each text, from votes and noisy labels.

    Voters are taken as independent given the class, each with its weight.
    The given label is one more voter whose accuracy is estimated like the
    others'.
    """
    weight = np.append(voter_weights(votes, labels), 1)
    posterior = 0.02 + 0.96 * labels
    with_labels = lambda: ((rows, np.column_stack([fired, labels[rows]])) for rows, fired in votes.blocks(FIRED))
    often = sum(fired.sum(0) for _, fired in with_labels()) / len(votes)
    for _ in range(rounds):
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        toxic = sum(fired.T @ posterior[rows] for rows, fired in with_labels())
        sums = (toxic, posterior.sum()), (often * len(votes) - toxic, (1 - posterior).sum())
        given = [np.clip((total + 0.5 * often + 0.01) / (size + 0.52), 1e-4, 1 - 1e-4) for total, size in sums]
        given[0][-1], given[1][-1] = max(given[0][-1], 0.5), min(given[1][-1], 0.5)
        present, absent = weight * np.log(given[0] / given[1]), weight * np.log((1 - given[0]) / (1 - given[1]))
        for rows, fired in with_labels():
            logit = np.log(prior / (1 - prior)) + fired @ present + (1 - fired) @ absent
            posterior[rows] = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def fit_linear(features: Features, target: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by Newton steps, whose sums are added up block by block."""
    ridge = np.full(features.columns + 1, penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(features.columns + 1)
    for _ in range(rounds):
        slope, bend = ridge * weights, np.diag(ridge)
        for rows, dense in features.blocks():
            design = np.column_stack([dense, np.ones(len(dense))])
            chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            slope += design.T @ (chance - target[rows])
            bend += (design.T * (chance * (1 - chance) + 1e-6)) @ design
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label.

    Up to ``max_labelled`` labels are used, picked by a hash of their ids.
    Without any label the model scores every text 0.
    """
    picked = (labels.where("toxic is not null and doc_id is not null")
              .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(max_labelled))
    texts = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled")).select("text", "toxic")
    voters = choose_voters(texts)
    model = ToxicityModel(voters, np.zeros(2 * len(voters)), -30.0)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            rows = [model.features(votes_of(text, voters, known)) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "at": [np.array(at, "<i4").tobytes() for at, _ in rows],
                                "value": [np.array(value, "<f4").tobytes() for _, value in rows]})

    rows = texts.mapInPandas(vectors, "toxic int, at binary, value binary").collect()  # at most max_labelled
    if not rows:
        return model
    starts = np.cumsum([0] + [len(row["at"]) // 4 for row in rows])
    at, values = (np.frombuffer(b"".join(row[name] for row in rows), kind) for name, kind in (("at", "<i4"), ("value", "<f4")))
    features = Features(2 * len(voters), starts, at, values)
    model.weights, model.bias = fit_linear(features, label_posteriors(features, np.array([row["toxic"] for row in rows])))
    return model
