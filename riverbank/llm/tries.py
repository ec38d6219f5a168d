"""The prefix trie of conversations: which of them begin with the same turns.

Every conversation becomes a row of turn ids.  The rows are dealt over shards
in their sorted order, so conversations that begin alike lie side by side.  A
shard pads its rows to a matrix and sorts it by columns; a node starts in each
row that differs from the row above in any column so far, and the runs between
starts give the figures of every depth.  Only nodes at the edge of a shard can
go on in the next one; their figures are added up at the end.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.llm.columns import broadcast_within
from riverbank.llm.storage import stored

#: Bytes of one turn id: two unsigned 64-bit numbers.
TURN_BYTES = 16
#: Bytes of turn ids that a shard holds.
SHARD_BYTES = 8 << 20
#: Turns that are sorted at a time; longer conversations go on in the next block, so padding stays small.
BLOCK_TURNS = 16
#: Rows of edge nodes that may be broadcast.
MAX_EDGE_ROWS = 1_000_000

NODE_SCHEMA = """shard int, node binary, parent_node binary, depth long, conv_id long, parent_conv_id long,
    n_convs long, n_children long, n_leaves long, saved_chars long, ends array<long>"""


@dataclass
class Level:
    """The nodes of one depth in a shard, in sorted order.

    ``first`` and ``last`` tell whether a node holds the row before or after
    the shard; such a node goes on in a neighbouring shard.
    """

    parent: np.ndarray
    n_rows: np.ndarray
    least: np.ndarray
    n_chars: np.ndarray
    first: np.ndarray
    last: np.ndarray
    ends: list[np.ndarray]


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``path``, the ids of its turns in order, and ``n_chars``, their lengths."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text))
    cells = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                         F.struct("turn", turn_id.alias("id"), F.length(text).alias("n")).alias("cell"))
    if conversations is not None:
        cells = cells.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                  allowMissingColumns=True)
    return (cells.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("cell")).alias("cells"))
            .select("conv_id", F.unhex(F.array_join("cells.id", "")).alias("path"), F.col("cells.n").alias("n_chars")))


def sharded(paths: DataFrame, shard_bytes: int) -> DataFrame:
    """Deal paths over shards in sorted order; ``side`` marks copies of the rows before (-1) and after (1) a shard."""
    n_bytes = paths.agg(F.sum(F.octet_length("path") + TURN_BYTES)).first()[0] or 0
    dealt = stored(paths.repartitionByRange(n_bytes // shard_bytes + 1, "path", "conv_id")
                   .withColumn("shard", F.spark_partition_id()), "trie-shards")
    in_order = Window.orderBy("shard")  # one row per shard
    edges = (dealt.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
             .select("shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")))
    neighbours = edges.select("shard", F.stack(F.lit(2), F.lit(-1), "before", F.lit(1), "after").alias("side", "path"))
    return dealt.withColumn("side", F.lit(0)).unionByName(neighbours.where("path is not null"), allowMissingColumns=True)


def levels(ids: np.ndarray, side: np.ndarray, paths: list[bytes], chars: np.ndarray) -> list[Level]:
    """The nodes of every depth; ``chars`` holds the lengths of all turns, row after row."""
    size = np.array([len(path) // TURN_BYTES for path in paths])
    begin = np.cumsum(size) - size
    cells = np.frombuffer(b"".join(paths), ">u8").astype("u8").reshape(-1, 2)
    real = side == 0

    def level(rows: np.ndarray, starts: np.ndarray, parent: np.ndarray, depth: int) -> Level:
        """Figures of the runs of ``rows`` that begin at ``starts``."""
        here, n_nodes = real[rows], len(starts)
        ended = np.flatnonzero(here & (size[rows] == depth))
        node = np.searchsorted(starts, ended, "right") - 1
        ended_ids = ids[rows[ended]]
        cuts = np.cumsum(np.bincount(node, minlength=n_nodes))[:-1]
        return Level(
            parent, np.add.reduceat(here.astype("i8"), starts),
            np.minimum.reduceat(np.where(here, ids[rows], np.iinfo("i8").max), starts),
            np.maximum.reduceat(chars[begin[rows] + depth - 1] * here, starts) if depth else np.zeros(1, "i8"),
            np.logical_or.reduceat(side[rows] < 0, starts), np.logical_or.reduceat(side[rows] > 0, starts),
            np.split(ended_ids[np.lexsort((ended_ids, node))], cuts))

    everything = np.arange(len(ids))
    found = [level(everything, np.zeros(1, int), np.full(1, -1), 0)]
    group = np.zeros(len(ids), int)  # each row's node at the depth reached so far
    for base in range(0, int(size.max()), BLOCK_TURNS):
        rows = np.flatnonzero(size > base)
        width = min(BLOCK_TURNS, int(size[rows].max()) - base)
        block = np.zeros((width, 2, len(rows)), "u8")
        for column in range(width):
            deep = np.flatnonzero(size[rows] > base + column)
            block[column][:, deep] = cells[begin[rows[deep]] + base + column].T
        order = np.lexsort((*block.reshape(2 * width, -1)[::-1], group[rows]))
        rows, block = rows[order], block[:, :, order]
        changed = np.ones(len(rows), bool)
        changed[1:] = group[rows[1:]] != group[rows[:-1]]
        for column in range(width):
            changed[1:] |= (block[column][:, 1:] != block[column][:, :-1]).any(0)
            deep = np.flatnonzero(size[rows] > base + column)
            starts = np.flatnonzero(changed[deep])
            found.append(level(rows[deep], starts, group[rows[deep[starts]]], base + column + 1))
            group[rows[deep]] = np.cumsum(changed[deep]) - 1
    return found


def prefix_keys(path: bytes | None) -> list[bytes]:
    """A key for every prefix of a path, the empty one first."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for at in range(0, len(path or b""), TURN_BYTES):
        digest.update(path[at:at + TURN_BYTES])
        keys.append(digest.digest())
    return keys


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard, those at its edges with keys and with this shard's part of their figures."""
    rows = rows.sort_values("side", kind="stable")
    side, paths = rows["side"].to_numpy(), rows["path"].tolist()
    chars = [np.zeros(len(path) // TURN_BYTES, "i8") if n is None else np.asarray(n, "i8")
             for path, n in zip(paths, rows["n_chars"])]
    found = levels(rows["conv_id"].fillna(0).to_numpy("i8"), side, paths, np.concatenate(chars))
    before = prefix_keys(paths[0] if side[0] < 0 else None)
    after = prefix_keys(paths[-1] if side[-1] > 0 else None)
    tables, below = [], None
    for depth in reversed(range(len(found))):
        at = found[depth]
        n_nodes, begun = len(at.parent), (at.n_rows > 0) & ~at.first
        children, leaves = np.zeros(n_nodes, "i8"), np.zeros(n_nodes, "i8")
        saved = at.n_rows * at.n_chars - begun * at.n_chars
        runs = np.zeros(n_nodes, "i8")
        if below:
            parent, child_begun, child_leaves, child_saved = below
            np.add.at(runs, parent, 1)
            np.add.at(children, parent, child_begun)
            np.add.at(leaves, parent, child_leaves)
            np.add.at(saved, parent, child_saved)
        leaves += (at.n_rows > 0) & ~at.last & (runs == 0)
        below = at.parent, begun, leaves, saved
        keys = np.full(n_nodes, None, object)
        for i in np.flatnonzero(at.first | at.last):
            keys[i] = before[depth] if at.first[i] else after[depth]
        parent_keys, parent_ids = np.full(n_nodes, None, object), np.full(n_nodes, None, object)
        if depth:
            up = found[depth - 1]
            for i in np.flatnonzero((up.first | up.last)[at.parent]):
                parent_keys[i] = before[depth - 1] if up.first[at.parent[i]] else after[depth - 1]
            parent_ids = pd.array(up.least[at.parent], "Int64")
        table = pd.DataFrame({
            "shard": rows["shard"].iloc[0], "node": keys, "parent_node": parent_keys, "depth": depth,
            "conv_id": at.least, "parent_conv_id": pd.array(parent_ids, "Int64"), "n_convs": at.n_rows,
            "n_children": children, "n_leaves": leaves, "saved_chars": saved, "ends": pd.Series(at.ends, dtype=object)})
        tables.append(table[at.n_rows > 0])
    return pd.concat(tables)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a sequence of turns with which at least one conversation begins;
    the root, without turns, holds all of them.  ``conversations`` may list
    ids that have no turns.

    * ``conv_id``: the least conversation of the node; with ``depth`` it names the node.
    * ``parent_conv_id``: that of the node one turn shorter; null for the root.
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, nodes one turn longer, and nodes
      without any such below it, itself included.
    * ``saved_chars``: characters that need not be stored or computed again if all nodes from here
      on are shared.
    * ``ends``: ids of the conversations that end here, ascending.

    Turns are ordered by ``turn``, null first, those that share a number by a
    hash of their content.  Null roles and texts count as empty.  Turns
    without a ``conv_id`` belong to no conversation and are left out.  No
    conversations give no rows.  A conversation must fit a row with 20 bytes a
    turn, as must the ids of all conversations that are equal.
    """
    dealt = sharded(stored(turn_paths(turns, conversations), "trie-paths"), shard_bytes)
    parts = stored(dealt.groupBy("shard").applyInPandas(shard_nodes, NODE_SCHEMA), "trie-nodes")
    pieces = F.sort_array(F.collect_list(F.struct("shard", "ends")))
    edges = parts.where("node is not null").groupBy("node").agg(
        F.max("parent_node").alias("parent_node"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_chars")],
        F.flatten(F.transform(pieces, lambda piece: piece["ends"])).alias("ends"))
    parents = edges.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("edge_parent"))
    nodes = parts.where("node is null").drop("shard").unionByName(edges)
    return (nodes.join(broadcast_within(parents, MAX_EDGE_ROWS), "parent_node", "left")
            .withColumn("parent_conv_id", F.coalesce("edge_parent", "parent_conv_id"))
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends"))
