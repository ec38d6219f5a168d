"""Chat formatting with the cheapest repair of wrong role sequences.

A conversation is legal if it may start with a system turn, then alternates
between user and assistant.  Where roles are missing, unknown or out of order,
dynamic programming over the legal states finds the cheapest mix of merging a
turn into the one before it, giving it another role, and inserting empty turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
START = 3
#: Turning a system turn into another, or another into one, costs most.
MERGE, INSERT, RELABEL, RELABEL_SYSTEM = 1.0, 2.0, 3.0, 5.0
#: Turns of one conversation that are repaired as a piece; longer ones are repaired piece by piece.
PIECE_TURNS = 512
FAR = np.inf
#: (state before, role after) -> roles of the empty turns between them; other pairs can't follow each other.
BETWEEN = {
    (START, 0): (), (START, 1): (), (START, 2): (1,), (0, 1): (), (0, 2): (1,),
    (1, 2): (), (2, 1): (), (1, 1): (2,), (2, 2): (1,),
}


def step_costs() -> np.ndarray:
    """Cost of going from each state (rows) to each role, the label itself aside; merging is one way to stay."""
    costs = np.full((4, 4), FAR)
    for (before, after), between in BETWEEN.items():
        costs[before, after] = INSERT * len(between)
    for role in range(3):
        costs[role, role] = min(costs[role, role], MERGE)
    return costs


STEPS = step_costs()
LABELS = np.array([[0 if given == role else RELABEL_SYSTEM if 0 in (given, role) else RELABEL for role in range(3)] + [FAR]
                   for given in range(4)])


def piece_costs(roles: np.ndarray) -> np.ndarray:
    """Cheapest cost of a piece from each state before it (rows) to each state after it."""
    costs = np.where(np.eye(4, dtype=bool), 0.0, FAR)
    for role in roles:
        costs = (costs[:, :, None] + STEPS[None]).min(1) + LABELS[role]
    return costs


def piece_roles(roles: np.ndarray, before: int, after: int | None) -> list[int]:
    """The cheapest roles of a piece between two states; ``after`` None leaves the end free."""
    reach, back = np.where(np.arange(4) == before, 0.0, FAR), []
    for role in roles:
        ways = reach[:, None] + STEPS
        back.append(ways.argmin(0))
        reach = ways.min(0) + LABELS[role]
    state = int(reach.argmin()) if after is None else after
    chosen = []
    for ways in reversed(back):
        chosen.append(state)
        state = int(ways[state])
    return chosen[::-1]


@lru_cache(maxsize=1024)
def piece_repairs(codes: bytes, before: int, after: int | None) -> tuple[list[str], list[bool], list[list[str]]]:
    """Repaired roles of a piece, whether each turn is merged, and the roles of empty turns before it.

    Most conversations share a few sequences of roles, so results are kept.
    """
    chosen = piece_roles(np.frombuffer(codes, np.uint8), before, after)
    steps = list(zip([before, *chosen], chosen))
    return ([ROLES[role] for role in chosen], [state == role for state, role in steps],
            [[] if state == role else [ROLES[r] for r in BETWEEN[state, role]] for state, role in steps])


def in_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of whole groups from sorted rows, with the edges of the groups.

    The last group of a frame may go on in the next one, so it moves there.
    """
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if frame.empty:
            continue
        edges = np.flatnonzero((frame[keys] != frame[keys].shift()).any(axis=1).to_numpy())
        if len(edges) > 1:
            yield frame.iloc[:edges[-1]], edges
        held = frame.iloc[edges[-1]:].reset_index(drop=True)
    if held is not None:
        yield held, np.array([0, len(held)])


def repair_roles(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Every turn with its repaired role and its rendered part of the conversation.

    Returns ``conv_id``, ``turn``, ``given_role``, ``role``, ``merged`` (the
    turn continues the one before it), ``inserted`` (roles of empty turns put
    before it), ``position`` (from 0 within its piece of 512 turn numbers) and
    ``rendered``; the parts in order of turn and position make up the
    conversation.  Turns without a number come last; equal numbers are ordered
    by role and text.  Null texts are empty, and null ids form one
    conversation.
    """
    known = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim(F.col(role)))), F.lit(0)).cast("int")
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("given_role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(conv_id).cast("string"), F.lit("")).alias("conv"),
        F.coalesce(F.floor(F.col(turn) / PIECE_TURNS), F.lit((1 << 62))).cast("long").alias("piece"),
        F.when(known == 0, START).otherwise(known - 1).alias("code"))
    order = [F.col("turn").asc_nulls_last(), "given_role", "text"]

    def cost(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, edges in in_groups(frames, ["conv", "piece"]):
            codes = frame["code"].to_numpy()
            yield frame[["conv", "piece"]].iloc[edges[:-1]].assign(
                costs=[piece_costs(codes[a:b]).ravel().tolist() for a, b in zip(edges, edges[1:])])

    def meet(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece", ignore_index=True)
        reach = [np.where(np.arange(4) == START, 0.0, FAR)]
        matrices = [np.array(costs).reshape(4, 4) for costs in pieces["costs"]]
        for costs in matrices:
            reach.append((reach[-1][:, None] + costs).min(0))
        states = [int(reach[-1].argmin())]
        for before, costs in zip(reach[-2::-1], reversed(matrices)):
            states.append(int((before + costs[:, states[-1]]).argmin()))
        states.reverse()
        return pd.DataFrame({"conv": pieces["conv"], "piece": pieces["piece"], "before": states[:-1], "after": states[1:]})

    # Only conversations of more than one piece need to agree on the states between pieces.
    long = (rows.groupBy("conv").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a < b").select("conv"))
    costs = (rows.select("conv", "piece", "turn", "given_role", "text", "code").join(long, "conv", "left_semi")
             .repartition("conv", "piece").sortWithinPartitions("conv", "piece", *order)
             .select("conv", "piece", "code").mapInPandas(cost, "conv string, piece long, costs array<double>"))
    states = costs.groupBy("conv").applyInPandas(meet, "conv string, piece long, before int, after int")

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, edges in in_groups(frames, ["conv", "piece"]):
            codes = frame["code"].to_numpy().astype(np.uint8)
            ends = frame[["before", "after"]].iloc[edges[:-1]].astype(float).to_numpy()
            roles, merged, inserted = [], [], []
            for a, b, (before, after) in zip(edges, edges[1:], ends):
                found = piece_repairs(codes[a:b].tobytes(), START if np.isnan(before) else int(before),
                                      None if np.isnan(after) else int(after))
                roles += found[0]
                merged += found[1]
                inserted += found[2]
            yield frame[["conv_id", "turn", "given_role", "text"]].assign(
                role=roles, merged=merged, inserted=inserted,
                position=np.arange(len(frame)) - np.repeat(edges[:-1], np.diff(edges)))

    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    repaired = (rows.join(states, ["conv", "piece"], "left").repartition("conv", "piece")
                .sortWithinPartitions("conv", "piece", *order)
                .mapInPandas(repair, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, given_role string, text string, role string, "
                                     "merged boolean, inserted array<string>, position int"))
    opened = F.concat(F.array_join(F.transform("inserted", lambda r: F.concat(F.lit("<|"), r, F.lit("|>\n\n"))), ""),
                      F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("\n"))
    return repaired.withColumn("rendered", F.when(F.col("merged"), F.concat("text", F.lit("\n"))).otherwise(opened)).drop("text")
