"""Hard negatives: rows of another label that score close to an anchor's positives, but not too close.

A score is the inner product of whole-number vectors, so it is exact and equal on every machine.
Rows are dealt to blocks of ``BLOCK`` rows. Each block gets an R-tree, packed by sort-tile-recursive
order: sorted by one coordinate and cut into slabs, each of these by the next coordinate, and so on
down to leaves of ``LEAF`` rows. The smallest box around a node's rows limits every coordinate's part
of the inner product, and so the score of all rows in it. Each anchor visits a block's nodes from the
best limit down. It leaves out nodes whose limits lie outside its score windows, and stops where no
node can reach the kth row found. Nodes that could tie with the kth are visited, as ties go to the
smaller vec_id. The best rows of all blocks are merged for each anchor.

Anchors meet every block, so blocks bound the memory of a task, whatever a label's share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stadtlab.llm.tables import saved, shuffle_partitions

BLOCK = 16_384
LEAF = 128
#: Positives of an anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 3
#: A negative scores from this to that many hundredths of its positive.
LOW, HIGH = 50, 95
#: Largest sum of products that floating-point numbers hold exactly.
EXACT = 1 << 53


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """The vector's parts times ``scale``, rounded down; null if it is null or has a null or non-finite part."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Tree(NamedTuple):
    """Rows in packed order; leaf i holds those from starts[i] to starts[i + 1], within its box."""

    rows: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ids: np.ndarray
    labels: np.ndarray


def packed_order(rows: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order: halve by the coordinates of largest spread in turn, down to leaves."""
    axes = np.argsort(-np.ptp(rows, axis=0), kind="stable") if rows.shape[1] else np.zeros(0, int)
    order, size, k = np.arange(len(rows)), 1 << max(0, (len(rows) - 1).bit_length()), 0
    while size > LEAF and len(axes):
        slab = np.arange(len(rows)) // size
        order = order[np.lexsort((rows[order, axes[k % len(axes)]], slab))]
        size, k = size // 2, k + 1
    return order


def tree(rows: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Tree:
    order = packed_order(rows)
    rows = rows[order]
    starts = np.arange(0, len(rows), LEAF)
    return Tree(rows, np.append(starts, len(rows)), np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts), ids[order], labels[order])


def search(index: Tree, anchor: np.ndarray, fits, windows: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
    """The best ``k`` (score, id) in each of ``windows`` (least and greatest score) among rows that ``fits`` (ids, labels) allows."""
    up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
    most = index.high @ up + index.low @ down
    least = index.low @ up + index.high @ down
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    wanted = np.flatnonzero(((most[:, None] >= windows[:, 0]) & (least[:, None] <= windows[:, 1])).any(1))
    queue = [(-most[i], i) for i in wanted.tolist()]
    heapify(queue)
    # Scores from which a row can still enter a window's list.
    bars = windows[:, 0].copy()
    while queue:
        limit, leaf = heappop(queue)
        if -limit < bars.min():
            break
        useful = (-limit >= bars) & (least[leaf] <= windows[:, 1])
        if not useful.any():
            continue
        at = slice(index.starts[leaf], index.starts[leaf + 1])
        scores = index.rows[at] @ anchor
        inside = (scores[:, None] >= bars) & (scores[:, None] <= windows[:, 1]) & fits(index.ids[at], index.labels[at])[:, None]
        for w in np.flatnonzero(inside.any(0)).tolist():
            hits = inside[:, w]
            new = zip(map(int, scores[hits].tolist()), index.ids[at][hits].tolist(), strict=True)
            found[w] = sorted([*found[w], *new], key=lambda x: (-x[0], x[1]))[:k]
            if len(found[w]) == k:
                bars[w] = found[w][-1][0]
    return found


def vectors_of(batch: pa.RecordBatch, name: str = "vector") -> np.ndarray:
    return batch[name].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def searching(negatives: bool):
    """Answer the anchors of each block, which follow its rows."""
    k = NEGATIVES if negatives else POSITIVES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, index = None, [], None
        for batch in batches:
            edges = np.flatnonzero(np.diff(np.stack([np.asarray(batch["block"]), np.asarray(batch["side"])]), axis=1).any(0)) + 1
            for a, b in zip([0, *edges], [*edges, len(batch)], strict=True):
                piece = batch.slice(a, b - a)
                if not len(piece):
                    continue
                if piece["block"][0].as_py() != block:
                    block, parts, index = piece["block"][0].as_py(), [], None
                if piece["side"][0].as_py() == 0:
                    parts.append((vectors_of(piece), np.asarray(piece["vec_id"]), np.asarray(piece["label"])))
                    continue
                if not parts:
                    continue
                anchors = vectors_of(piece)
                if index is None:
                    rows, ids, labels = (np.concatenate(x) for x in zip(*parts, strict=True))
                    size = max(1, np.abs(rows).max(initial=0).item())
                    index = tree(rows, ids, labels)
                    floats = index._replace(rows=index.rows.astype(float), low=index.low.astype(float), high=index.high.astype(float))
                # Floating-point products are faster, and exact as long as they are small.
                small = size * np.abs(anchors).max(initial=1).item() * (anchors.shape[1] + 1) < EXACT
                out = []
                for x, own, label, positives in zip(anchors.astype(float) if small else anchors, piece["vec_id"].to_pylist(), piece["label"].to_pylist(), piece["positives"].to_pylist(), strict=True):
                    if negatives:
                        windows = np.array([(-(-LOW * p["score"] // 100), HIGH * p["score"] // 100) for p in positives])
                        found = search(floats if small else index, x, lambda ids, labels, label=label: labels != label, windows, k)
                        out += [(own, p["id"], p["score"], i, s) for p, rows in zip(positives, found, strict=True) for s, i in rows]
                    else:
                        everything = np.array([(np.iinfo(np.int64).min, np.iinfo(np.int64).max)])
                        found = search(floats if small else index, x, lambda ids, labels, label=label, own=own: (labels == label) & (ids != own), everything, k)
                        out += [(own, None, None, i, s) for s, i in found[0]]
                yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in out], pa.int64()) for c in range(5)], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def best(rows: DataFrame, anchors: DataFrame, block: Column, blocks: Column, negatives: bool) -> DataFrame:
    """Each anchor's best rows of all blocks: ``block`` places a row, ``blocks`` lists those that an anchor visits."""
    names = ["vec_id", "label", "vector"]
    none = F.lit(None).cast("array<struct<score:long,id:long>>")
    sides = rows.select(block.alias("block"), F.lit(0).alias("side"), *names, none.alias("positives"))
    sides = sides.union(anchors.select(F.explode(blocks).alias("block"), F.lit(1).alias("side"), *names, "positives" if negatives else none.alias("positives")))
    dealt = sides.repartition(shuffle_partitions(rows.sparkSession), "block").sortWithinPartitions("block", "side")
    found = dealt.mapInArrow(searching(negatives), "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= (NEGATIVES if negatives else POSITIVES))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Mine negatives for the rows of ``vectors`` (vec_id integer, label integer, vector array<long>) that ``is_anchor`` marks.

    An anchor's positives are its ``POSITIVES`` best other rows of the same label. For each, the
    ``NEGATIVES`` best rows of other labels are returned whose score is ``LOW`` to ``HIGH`` hundredths
    of the positive's: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null vec_id, label or vector take no part, nor does an empty vector. Vectors of
    different lengths are never compared. Of rows that share a vec_id, the one with the smallest label
    and vector counts. Positives with a score below zero have no negatives.
    """
    known = vectors.where("vec_id is not null and label is not null and size(vector) > 0")
    known = known.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("anchor"))
    rows = known.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    rows = saved(rows.withColumn("length", F.size("vector")), "vectors")
    anchors = rows.where("anchor")

    def numbered(*keys: str) -> tuple[DataFrame, DataFrame]:
        """Rows and anchors with the number of blocks for their key."""
        sizes = saved(rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "blocks")
        return rows.join(sizes, list(keys)), sizes

    def name(*keys: str, number: Column) -> Column:
        return F.xxhash64(*keys, number)

    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt, sizes = numbered("length", "label")
    same = best(dealt, anchors.join(sizes, ["length", "label"]), name("length", "label", number=own), F.transform(every, lambda i: name("length", "label", number=i)), False)
    positives = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    asking = saved(anchors.join(positives, "vec_id"), "anchors")

    dealt, sizes = numbered("length")
    other = best(dealt, asking.join(sizes, ["length"]), name("length", number=own), F.transform(every, lambda i: name("length", number=i)), True)
    return other.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
