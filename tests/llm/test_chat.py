"""Repaired roles against a search through all role sequences.  All chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from riverbank.llm import chat


def cost_of(given, roles):
    """Cost of giving turns these roles, or None if no legal conversation has them in this order."""
    total, state = 0.0, chat.START
    for code, role in zip(given, roles):
        total += 0 if code == role else chat.RELABEL_SYSTEM if 0 in (code, role) else chat.RELABEL
        ways = [chat.MERGE] if role == state else []
        if (state, role) in chat.BETWEEN:
            ways.append(chat.INSERT * len(chat.BETWEEN[state, role]))
        if not ways:
            return None
        total, state = total + min(ways), role
    return total


def codes(rows):
    return [chat.ROLES.index(r.given_role) if r.given_role in chat.ROLES else chat.START for r in rows]


@pytest.mark.parametrize("piece", [3, 512])
def test_no_sequence_of_roles_is_cheaper(spark, monkeypatch, piece):
    monkeypatch.setattr(chat, "PIECE_TURNS", piece)
    rng = random.Random(2)
    names = ["system", "user", "assistant", None, "tool"]
    rows = [(c, t, rng.choice(names), None if rng.random() < 0.1 else f"text {c} {t}", "x")
            for c in range(60) for t in range(rng.randrange(1, 8))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, merged string").repartition(5)
    found = defaultdict(list)
    for row in chat.repair_roles(turns).collect():
        found[row.conv_id].append(row)
    assert sum(map(len, found.values())) == len(rows)
    for each in found.values():
        each.sort(key=lambda r: r.turn)
        given, chosen = codes(each), [chat.ROLES.index(r.role) for r in each]
        costs = [cost_of(given, roles) for roles in itertools.product(range(3), repeat=len(given))]
        assert cost_of(given, chosen) == min(c for c in costs if c is not None)


def test_rendered_conversation(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hi"), (1, 1, "user", "a"), (1, 2, "user", "b"), (1, None, "assistant", "c"),
                                   (None, 0, "user", None), (None, 0, "user", None)], "conv_id int, turn int, role string, text string")
    rows = [r for r in chat.repair_roles(turns).collect() if r.conv_id == 1]
    rows.sort(key=lambda r: (r.turn is None, r.turn))
    assert "".join(r.rendered for r in rows) == "<|user|>\n\n<|assistant|>\nHi\n<|user|>\na\nb\n<|assistant|>\nc\n"
    assert chat.repair_roles(turns.limit(0)).count() == 0
