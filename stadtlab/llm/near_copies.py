"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. A scan over the texts hashes every shingle. Documents with equal sets become one.
2. Documents are dealt into lots by pairs of minimum hashes, twelve for each document. Two sets at
   similarity 0.8 miss all twelve once in 200,000 times, more similar ones far less often. Lots
   with the same members count once; large lots are compared in blocks, each a task's work.
3. In each lot, shingles are hashed into groups, and the counts by group make a document a point.
   An R-tree over the points bounds the overlap with everything below a box by the summed
   coordinate minima. The pairs that survive are verified on the whole shingle sets.
4. Links are joined into groups.

The texts stay where they are first written; what to compare each with is sent to that place.

The tree alone cannot deal out the work: points of unrelated texts lie about equally far apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.llm.tables import in_place, linked_groups, saved
from stadtlab.llm.words import mixed, shingles, texts, words
from stadtlab.sources.tables import read_table

LOTS = 12
GROUPS = 64
LEAF = 16
#: Documents of a large lot that are compared with as many others at once.
BLOCK = 256

_seeds = mixed(np.arange(1, 4 * LOTS + 1, dtype=np.uint64))
FACTORS, SHIFTS = _seeds[: 2 * LOTS] | np.uint64(1), _seeds[2 * LOTS :]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for text in texts(column, 1 << 18):
        found, at = shingles(words(text))
        for i in range(len(at) - 1):
            own = np.sort(found[at[i] : at[i + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def digest(own: np.ndarray) -> bytes | None:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None


def lot_keys(own: np.ndarray) -> np.ndarray:
    """Pairs of minimum hashes, as one number each."""
    least = np.full(2 * LOTS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(own), 8192):
        least = np.minimum(least, (own[None, i : i + 8192] * FACTORS[:, None] + SHIFTS[:, None]).min(1))
    return mixed(least[::2] * np.uint64(31) + mixed(least[1::2]) + np.arange(LOTS, dtype=np.uint64)).view(np.int64)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, marks, keys = [], [], []
        for own in shingle_sets(batch["text"]):
            sizes.append(len(own))
            marks.append(digest(own))
            keys.append(lot_keys(own) if len(own) else np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))
        columns = [*(batch[x] for x in ("home", "row", "doc_id")), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), lists]
        yield pa.RecordBatch.from_arrays(columns, ["home", "row", "doc_id", "n_shingles", "shingle_set", "keys"])


def sets_to_compare(texts_here: pa.Table, sent: pa.Table) -> pa.Table:
    """The shingle sets of those texts of one home that are compared with others, and where."""
    at = pc.index_in(texts_here["row"], value_set=sent["row"].combine_chunks())
    used = texts_here.filter(pc.is_valid(at))
    sets = pa.array([own.tobytes() for own in shingle_sets(used["text"])], pa.binary())
    return pa.table([used["doc_id"], sent["places"].take(at.drop_null()), sets], ["doc_id", "places", "hashes"])


def candidate_pairs(points: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each document in ``left``, those in ``right`` whose shared counts allow a similarity of 0.8.

    Similarity 0.8 needs an overlap of 4/9 of both sizes. ``right`` is packed by size into leaves,
    and leaves into nodes; each box keeps its greatest counts and its least size.
    """
    order = right[np.lexsort((points[right].argmax(1), sizes[right]))]
    leaves = [order[i : i + LEAF] for i in range(0, len(order), LEAF)]
    corner = np.stack([points[x].max(0) for x in leaves])
    least = np.array([sizes[x].min() for x in leaves])
    nodes = np.arange(0, len(leaves), LEAF)
    node_corner, node_least = np.maximum.reduceat(corner, nodes), np.minimum.reduceat(least, nodes)

    def may_link(i: int, counts: np.ndarray, size: np.ndarray) -> np.ndarray:
        return 9 * np.minimum(points[i], counts).sum(1) >= 4 * (sizes[i] + size)

    for i in left:
        open_nodes = np.flatnonzero(may_link(i, node_corner, node_least))
        below = (open_nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        below = below[below < len(leaves)]
        below = below[may_link(i, corner[below], least[below])]
        if len(below):
            found = np.concatenate([leaves[k] for k in below])
            yield i, found[may_link(i, points[found], sizes[found])]


def overlaps(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Shared shingles of each document in ``rows`` with each in ``columns``, by products of 0/1 matrices."""
    used = np.union1d(rows, columns)
    seen, counts = np.unique(np.concatenate([sets[k] for k in used]), return_counts=True)
    shared = seen[counts > 1]
    out = np.zeros((len(rows), len(columns)), np.float32)
    for first in range(0, len(shared), 8192):
        part = shared[first : first + 8192]
        has = np.zeros((len(sets), len(part)), np.float32)
        for k in used:
            own = sets[k]
            own = own[np.searchsorted(own, part[0]) : np.searchsorted(own, part[-1], "right")]
            at = np.searchsorted(part, own)
            has[k, at[part[at] == own]] = 1
        out += has[rows] @ has[columns].T
    return out


def links_in_block(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """A spanning set of the links between side 0 and side 1, or within side 0 if there is no side 1."""
    sizes = np.array([len(x) for x in sets])
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == 1) if (sides == 1).any() else left
    if len(sets) < 2 or not len(left):
        return []
    if len(sets) == 2:
        low, high = sorted(sizes.tolist())
        same = len(np.intersect1d(*sets, assume_unique=True)) if 100 * low >= 80 * high else 0
        return [(ids[0], ids[1])] if 100 * same >= 80 * (low + high - same) and ids[0] != ids[1] else []
    points = np.stack([np.bincount((x >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for x in sets])
    pairs = [(i, near[near != i]) for i, near in candidate_pairs(points, sizes, left, right)]
    pairs = [(i, near) for i, near in pairs if len(near)]
    if not pairs:
        return []
    rows, columns = np.array([i for i, _ in pairs]), np.unique(np.concatenate([near for _, near in pairs]))
    same = overlaps(sets, rows, columns)
    linked = 100 * same >= 80 * (sizes[rows][:, None] + sizes[columns][None, :] - same)
    a, b = np.nonzero(linked)
    a, b = rows[a], columns[b]
    root = np.arange(len(sets))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == root).all():
            return [(ids[i], ids[root[i]]) for i in np.flatnonzero(root != np.arange(len(root))) if ids[i] != ids[root[i]]]
        root = new[new]


def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each block; the rows of a block follow one another."""

    def compare(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sides, ids, sets = zip(*rows, strict=True)
        found = links_in_block(np.array(ids), np.array(sides), [np.frombuffer(x, np.uint64) for x in sets])
        return pa.RecordBatch.from_arrays([pa.array([int(x[k]) for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    block, rows, out = None, [], []
    for batch in batches:
        for own, *row in zip(*(batch[x].to_pylist() for x in ("block", "side", "doc_id", "hashes")), strict=True):
            if own != block and rows:
                out.append(compare(rows))
                rows = []
            block = own
            rows.append(tuple(row))
        yield from (x for x in out if x.num_rows)
        out = []
    if rows:
        yield compare(rows)


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id integer, text).

    component_id is the smallest doc_id reachable over links, the row's own included. Null and empty
    texts have no shingles and no links. Rows with a null doc_id have a null component_id. Rows that
    repeat a doc_id are versions of one document and share its links. Other columns are not read.
    """
    kept = in_place(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row")), "home", "texts")
    signed = saved(kept.mapInArrow(signatures, "home long, row long, doc_id long, n_shingles long, shingle_set binary, keys array<long>"), "signatures")
    least = F.min(F.struct("doc_id", "home", "row", "keys")).alias("least")
    first = saved(signed.where("shingle_set is not null and doc_id is not null").groupBy("shingle_set").agg(least).select("shingle_set", "least.*"), "first")
    # Each set has a dozen of these rows, so they hold no more than where its text is.
    members = first.select("home", "row", F.explode("keys").alias("lot"))

    lots = members.groupBy("lot").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("x")).where("n > 1")
    lots = saved(lots.groupBy("n", "x").agg(F.min("lot").alias("lot")), "lots")
    parts = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64(F.lit(2), "row"), parts)
    low, high = F.least(own, F.col("other")), F.greatest(own, F.col("other"))
    dealt = members.join(lots.select("lot", "n"), "lot").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    place = F.struct(F.xxhash64("lot", low, high).alias("block"), (own > low).cast("int").alias("side"))
    places = saved(dealt.groupBy("home", "row").agg(F.collect_list(place).alias("places")), "places")

    compared = kept.groupBy("home").cogroup(places.groupBy("home")).applyInArrow(sets_to_compare, "doc_id long, places array<struct<block: long, side: int>>, hashes binary")
    # Each set leaves Python once, however many blocks it goes to.
    spread = compared.select("doc_id", "hashes", F.inline("places"))
    found = spread.repartition("block").sortWithinPartitions("block").mapInArrow(links, "a long, b long")
    roots = linked_groups(found)
    groups = first.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("shingle_set", F.coalesce("root", "doc_id").alias("group"))
    joined = signed.join(saved(groups, "groups"), "shingle_set", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that are near copies of one with a smaller doc_id."""
    rest = near_copy_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(saved(rest, "copies"), "doc_id", "left_anti").select(*docs.columns)
