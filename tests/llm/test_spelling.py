"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from riverbank.llm import spelling


def edited(word, other):
    """One letter replaced, inserted or deleted."""
    if len(word) > len(other):
        word, other = other, word
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    return any(other[:i] + other[i + 1:] == word for i in range(len(other)))


def brute(counts):
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in words if abs(len(word) - len(other)) < 2 and other != word and edited(word, other)]
            for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None
    out = {}
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, n, len(near[word]), words.get(forms[word]))
    return out


def variants(docs):
    return {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in spelling.group_variants(docs).collect()}


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 60)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)


def random_words(seed, size):
    rng = random.Random(seed)
    stems = ["".join(rng.choices("abcdeéÀ", k=rng.randrange(5, 9))) for _ in range(size)]
    return {stem[:i] + rng.choice(["", "a", "é", stem[i:i + 1] * 2]) + stem[i + 1:]: rng.choice([1, 5, 6, 30, 150, 800])
            for stem in stems for i in rng.sample(range(len(stem)), 3)}


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(documents, small_cells, seed):
    counts = random_words(seed, 300)
    texts = [f"{word}, " * n for word, n in counts.items()]
    expected = brute(Counter(counts))
    assert sum(form is not None for form, *_ in expected.values()) > 50
    assert variants(documents(texts)) == expected


def test_given_texts(spark, sf001, small_cells):
    import re
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(400)
    upper = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(word for row in docs.collect() for word in re.findall("[A-Za-zÀ-ÿ]+", (row.text or "").translate(upper)))
    assert variants(docs) == brute(counts)


def test_chains_ties_and_odd_texts(documents):
    chain = {"planets": 5, "planetz": 25, "planetzz": 125, "planetzzy": 625}
    texts = [None, "", "1234 ---", "ÀÉ×÷ÿ" * 2 + " ", "A" * 70_000 + " ", "a" * 70_001 + " "] + [f"{w}-" * n for w, n in chain.items()]
    texts += ["Garden "] * 5 + ["gardens "] * 25 + ["gardenx "] * 25 + ["a" * 70_000] * 4 + ["a" * 70_001 + "!"] * 30
    found = variants(documents(texts))
    assert [found[word][1] for word in chain] == ["planetzzy"] * 4
    assert found["garden"] == ("gardens", "gardens", 5, 2, 25)
    assert found["a" * 70_000] == ("a" * 70_001, "a" * 70_001, 5, 1, 31)


def test_empty_table(documents):
    assert variants(documents(["x"]).limit(0)) == {}


def test_one_letter_never_moves_a_word_beyond_its_radius():
    rng = random.Random(5)
    for _ in range(300):
        word = "".join(rng.choices("abÿß", k=8))
        for other in (word[:3] + rng.choice("cé") + word[4:], word[:3] + word[4:]):
            a, b = (spelling.letter_counts(spelling.letters([w]))[0].astype(int) for w in (word, other))
            assert np.abs(a - b).sum() <= spelling.RADIUS[len(word) - len(other)]
