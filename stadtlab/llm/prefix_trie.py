"""The prefix trie of conversations: which openings they share, and what sharing them would save.

A node is a distinct sequence of first turns; its members are the conversations that start so. In
sorted order the members of a node are neighbours, and a stretch belongs to one node of depth d if
every two neighbours in it have d or more turns in common. So the conversations are sorted once over
the cluster. Each task takes a range, lists the turns that neighbours have in common (LCPs) and
builds a sparse table of range minima over them. A node's members then come from two binary searches
in that table, independent of all other nodes, and its figures from running totals.

Nodes that reach over the end of a range are found in several tasks, which give partial figures.
These are few: one for each depth that the conversations on both sides of the end share. They are
summed by the node's hash. So a common opening, or one conversation that is repeated very often, is
spread over tasks like any other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stadtlab.llm.tables import saved, shuffle_partitions

#: Bytes of a turn's hash.
WIDTH = 16
EMPTY_HASH = hashlib.sha256().hexdigest()
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("part", pa.int32()), *((x, pa.int64()) for x in ("conv_id", "depth", "parent_conv_id", *FIGURES)), ("ends", pa.string()), ("ends_sha256", pa.string())])
#: Nodes in one batch of a task's output.
BATCH = 20_000


def threads(conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations`` (conv_id integer, turn, role, text) with its turns in order.

    A turn is the hash of its role and text and its length in characters. Null turn numbers come
    first, equal ones are ordered by hash, and a null role or text is empty. Rows with a null conv_id
    belong to no conversation.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    # The length of the role keeps ("ab", "c") and ("a", "bc") apart.
    hashed = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", hashed.alias("hash"), F.length(text).cast("long").alias("chars"))
    grouped = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda x: F.struct(x["hash"].alias("hash"), x["chars"].alias("chars"))).alias("turns"))


class Minima(NamedTuple):
    """Sparse table: levels[k][i] is the least of the 2**k values from i on."""

    levels: list[np.ndarray]

    @classmethod
    def of(cls, values: np.ndarray) -> Minima:
        levels = [values]
        while 2 << (len(levels) - 1) <= len(values):
            half = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
        return cls(levels)

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - (1 << int(k)) + 1])
        return out

    def right(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """How far right of ``at`` all values are ``depth`` or more: the last such place."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            next_ = at + 1
            fits = next_ + (1 << k) <= len(self.levels[0])
            fits[fits] = self.levels[k][next_[fits]] >= depth[fits]
            at[fits] += 1 << k
        return at

    def left(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first place from which all values after it up to ``at`` are ``depth`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            start = at - (1 << k) + 1
            fits = start >= 1
            fits[fits] = self.levels[k][start[fits]] >= depth[fits]
            at[fits] -= 1 << k
        return at


def common(keys: list[bytes]) -> np.ndarray:
    """Turns that each key has in common with the one before it; 0 for the first."""
    sizes = np.array([len(x) // WIDTH for x in keys])
    flat = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(keys)), sizes)
    depth = np.arange(len(flat)) - starts[row]
    before = np.maximum(row - 1, 0)
    inside = (row > 0) & (depth < sizes[before])
    same = np.zeros(len(flat), bool)
    same[inside] = (flat[inside] == flat[(starts[before] + depth)[inside]]).all(1)
    # The first turn that differs ends the common ones.
    out = np.where(np.arange(len(keys)) > 0, sizes, 0)
    np.minimum.at(out, row[~same], depth[~same])
    return out


def prefix_hashes(key: bytes, depth: int) -> list[bytes]:
    """Names of the nodes of depth 0 to ``depth`` on a conversation's path."""
    running, names = hashlib.blake2b(digest_size=16), []
    for d in range(depth + 1):
        names.append(running.copy().digest())
        running.update(key[d * WIDTH : (d + 1) * WIDTH])
    return names


def nodes_of_range(part: int, keys: list[bytes], chars: np.ndarray, ids: np.ndarray, before: bytes | None, after: bytes | None) -> Iterator[pa.RecordBatch]:
    """All nodes with members in one sorted range; ``before`` and ``after`` are the keys around it, None at the ends.

    ``chars`` holds the lengths of all turns, end to end.
    """
    sizes = np.array([len(x) // WIDTH for x in keys])
    lcp = common([before or b"", *keys, after or b""])
    # Turns shared with the neighbours outside; not even the root reaches over the ends of the table.
    open_left = -1 if before is None else int(lcp[1])
    open_right = -1 if after is None else int(lcp[-1])
    shared = lcp[1:-1].copy()
    shared[0] = open_left
    following = np.append(shared[1:], open_right)

    totals = np.concatenate([[0], np.cumsum(chars)])
    starts = np.cumsum(sizes) - sizes
    whole = totals[starts + sizes] - totals[starts]
    new = totals[starts + sizes] - totals[starts + np.maximum(shared, 0)]

    def running(x: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(x)])

    all_chars, new_chars, leaves = running(whole), running(new), running(following < sizes)

    # Candidates: every prefix of a conversation that the one before it in the range does not have.
    least = np.append(-1, shared[1:])
    counts = sizes - least
    offsets = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(keys)), counts)
    depth = np.arange(len(row)) - offsets[row] + least[row] + 1
    minima = Minima.of(shared)
    end = minima.right(row, depth)
    n = end - row + 1
    smallest = Minima.of(ids).least(row, end)
    above = minima.left(row, depth - 1)
    parent = np.where(depth > 0, offsets[above] + depth - 1 - least[above] - 1, -1)

    # A node starts here unless it was already open at the left end.
    started = (row > 0) | (depth > open_left)
    children = np.bincount(parent[started & (depth > 0)], minlength=len(row))
    skipped = totals[starts[row] + np.maximum(depth - 1, 0)] - totals[starts[row]]
    distinct = new_chars[end + 1] - new_chars[row] + np.where(started, whole[row] - skipped - new[row], 0)
    saved_chars = all_chars[end + 1] - all_chars[row] - n * skipped - distinct

    # Members without further turns are the copies of a node's first conversation.
    new_key = np.append(True, (shared[1:] < sizes[1:]) | (sizes[1:] != sizes[:-1]))
    copies = np.append(np.flatnonzero(new_key)[1:], len(keys))[np.cumsum(new_key) - 1]
    ending = sizes[row] == depth
    crossing = ~started | ((end == len(keys) - 1) & (depth <= open_right))
    open_nodes = np.flatnonzero(crossing)
    deepest = dict(zip(row[open_nodes].tolist(), depth[open_nodes].tolist(), strict=True))
    paths = {i: prefix_hashes(keys[i], d) for i, d in deepest.items()}
    names = {i: paths[r][d] for i, r, d in zip(open_nodes.tolist(), row[open_nodes].tolist(), depth[open_nodes].tolist(), strict=True)}
    for first in range(0, len(row), BATCH):
        lot = range(first, min(first + BATCH, len(row)))
        ends, hashes = [], []
        for i in lot:
            text = ",".join(map(str, ids[row[i] : copies[row[i]]].tolist())) if ending[i] else ""
            ends.append(text if crossing[i] else None)
            hashes.append(None if crossing[i] else hashlib.sha256(text.encode()).hexdigest() if text else EMPTY_HASH)
        at = slice(lot.start, lot.stop)
        over = crossing[parent[at]] & (depth[at] > 0)
        columns = [
            [names.get(i) for i in lot],
            [names[int(p)] if x else None for p, x in zip(parent[at], over, strict=True)],
            np.full(len(lot), part, np.int32),
            smallest[at],
            depth[at],
            pa.array(smallest[parent[at]], mask=over | (depth[at] == 0)),
            n[at],
            children[at],
            leaves[end[at] + 1] - leaves[row[at]],
            saved_chars[at],
            ends,
            hashes,
        ]
        yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, field.type) for x, field in zip(columns, NODES, strict=True)], schema=NODES)


def find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range, whose rows come in order, with the neighbours outside marked by their side."""
    part, keys, chars, ids, around = 0, [], [], [], {-1: None, 1: None}
    for batch in batches:
        chars.append(batch["chars"].flatten().to_numpy())
        for number, side, key, conv_id in zip(*(batch[x].to_pylist() for x in ("part", "side", "key", "conv_id")), strict=True):
            if side:
                around[side] = key
            else:
                part = number
                keys.append(key)
                ids.append(conv_id)
    if keys:
        yield from nodes_of_range(part, keys, np.concatenate(chars), np.array(ids), around[-1], around[1])


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ends, whose pieces come in order."""
    node, running, written = None, hashlib.sha256(), False
    for batch in batches:
        done = []
        for name, text in zip(batch["node"], batch["ends"], strict=True):
            if name.as_py() != node:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running, written = name.as_py(), hashlib.sha256(), False
            piece = text.as_py()
            running.update((("," if written else "") + piece).encode())
            written = True
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], kind) for k, kind in ((0, pa.binary()), (1, pa.string()))], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(rows: DataFrame) -> DataFrame:
    """All nodes of the trie of ``rows`` (conv_id long, turns as from ``threads``; an empty list for a conversation without turns).

    Returns for each node: conv_id (its smallest member), depth, parent_conv_id (its parent's; null
    for the root), n_convs, n_children, n_leaves (nodes without children in its subtree),
    saved_tokens (characters saved by keeping each turn of its subtree once) and ends_sha256 (hash of
    the ids of conversations that end there). Without rows there is no node, not even a root. A
    conv_id that occurs twice counts as two members.
    """
    parts = shuffle_partitions(rows.sparkSession)
    key = F.unhex(F.array_join(F.transform("turns", lambda x: F.hex(x["hash"])), ""))
    flat = rows.where("conv_id is not null").select("conv_id", key.alias("key"), F.col("turns.chars").alias("chars"))
    placed = saved(flat.repartitionByRange(parts, "key", "conv_id").withColumn("part", F.spark_partition_id()), "threads")

    # One row for each range: the keys next to it.
    edges = placed.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    order = Window.orderBy("part")
    edges = edges.select("part", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    no_chars = F.array().cast("array<long>")
    around = edges.select("part", F.inline(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("key")), F.struct(F.lit(1).alias("side"), F.col("after").alias("key")))))
    around = around.where("key is not null").select("part", "side", "key", F.lit(0).cast("long").alias("conv_id"), no_chars.alias("chars"))
    both = placed.select("part", F.lit(0).alias("side"), "key", "conv_id", "chars").union(around)
    nodes = saved(both.repartitionById(parts, "part").sortWithinPartitions("part", "side", "key", "conv_id").mapInArrow(find_nodes, from_arrow_schema(NODES)), "nodes")

    open_nodes = nodes.where("node is not null")
    sums = [F.sum(x).alias(x) for x in FIGURES]
    merged = open_nodes.groupBy("node").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums)
    pieces = open_nodes.where("ends <> ''").select("node", "part", "ends").repartition("node").sortWithinPartitions("node", "part")
    hashes = pieces.mapInArrow(hash_ends, "node binary, ends_sha256 string")
    merged = saved(merged.join(hashes, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_HASH))), "open-nodes")

    names = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    closed = nodes.where("node is null")
    under_open = closed.where("parent is not null").drop("parent_conv_id").unionByName(merged.where("parent is not null"), allowMissingColumns=True)
    return closed.where("parent is null").select(names).union(under_open.join(parents, "parent").select(names)).union(merged.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(names))
