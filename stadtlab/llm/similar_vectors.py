"""Near-duplicate embeddings: vectors of one label with a cosine of 0.98 or more, found by spherical-cap filters.

Filters are directions; a vector belongs to every filter whose direction it is closer to than a
threshold. The directions form a product code: after a random rotation each half of the space has
its own random code words, and each pair of words, one from either half, is a filter. So a vector
is compared with 2m code words to find its filters among m * m. Vectors that share a filter are
verified with their cosine in double precision. Similar vectors share most of their filters.

The more words a code has, the more vectors lie near few directions only. Vectors below a least
number of filters therefore take their nearest ones, so that large tables lose no more links.

Equal vectors are compared once. Filters with many vectors are compared in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.llm.tables import linked_groups, saved
from stadtlab.sources.tables import read_table

COSINE = 0.98
#: Filters that a vector has on average.
FILTERS_EACH = 48
#: Filters that every vector has at least.
FILTERS_LEAST = 32
BLOCK = 512


def usable(vector: list | None) -> np.ndarray | None:
    """The vector of length 1, or None for one that is null, empty or zero or has null or non-finite parts."""
    if not vector or None in vector:
        return None
    x = np.array(vector, float)
    size = np.linalg.norm(x) if np.isfinite(x).all() else 0
    return x / size if 0 < size < np.inf else None


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = []
        for label, vector in zip(batch["label"].to_pylist(), batch["embedding"].to_pylist(), strict=True):
            ok = label is not None and usable(vector) is not None
            marks.append(hashlib.blake2b(repr(label).encode() + (np.array(vector, float) + 0.0).tobytes(), digest_size=16).digest() if ok else None)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(marks, pa.binary())], ["vec_id", "vector"])


def code(dimensions: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation, and the code words of both halves, scaled so that a filter's direction has length 1."""
    draw = np.random.default_rng(11)
    turn = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
    half = dimensions // 2
    both = [draw.standard_normal((n, words)) for n in (half, dimensions - half)]
    return turn, *(x / np.maximum(np.linalg.norm(x, axis=0), 1e-300) * np.sqrt(len(x) / dimensions) for x in both)


def filter_finder(words: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that lists the filters of a vector of length 1."""
    cut = NormalDist().inv_cdf(1 - FILTERS_EACH / words**2)
    codes: dict[int, tuple[np.ndarray, ...]] = {}

    def filters(x: np.ndarray) -> np.ndarray:
        turn, one, two = codes.get(len(x)) or codes.setdefault(len(x), code(len(x), words))
        x = x @ turn
        first, second = x[: len(one)] @ one, x[len(one) :] @ two
        bar = cut / np.sqrt(len(x))
        near = np.flatnonzero(first >= bar - second.max())
        a, b = np.nonzero(first[near][:, None] + second[None, :] >= bar)
        if len(a) >= FILTERS_LEAST:
            return near[a] * words + b
        # The nearest filters are pairs of each half's nearest words.
        i, j = (np.argsort(-y, kind="stable")[:FILTERS_LEAST] for y in (first, second))
        nearest = np.argsort(-(first[i][:, None] + second[j]), axis=None, kind="stable")[:FILTERS_LEAST]
        return i[nearest // len(j)] * words + j[nearest % len(j)]

    return filters


def decode(words: int):
    """List every filter of each vector."""
    filters = filter_finder(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [usable(x) for x in batch["embedding"].to_pylist()]
            kinds = (pa.list_(pa.int64()), pa.binary())
            out = [pa.array(x, kind) for x, kind in zip(([filters(x) for x in vectors], [x.tobytes() for x in vectors]), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"].cast(pa.string()), batch["copies"], *out], ["vec_id", "label", "copies", "filters", "unit"])

    return run


def links_in_block(rows: list[dict]) -> Iterator[tuple[int, int, int]]:
    """(vec_id, linked vectors, one vec_id it is grouped with), counting a pair only in the first filter it shares."""
    units: dict[int, list[dict]] = {}
    for row in rows:
        units.setdefault(len(row["unit"]), []).append(row)
    for own in units.values():
        x = np.stack([np.frombuffer(r["unit"]) for r in own])
        side, copies, ids = (np.array([r[k] for r in own]) for k in ("side", "copies", "vec_id"))
        linked = x @ x.T >= COSINE
        linked &= ids[:, None] != ids[None, :]
        if (side == 1).any():
            linked &= side[:, None] != side[None, :]
        if not linked.any():
            continue
        here = own[0]["filter"]
        before = [np.array([f for f in r["filters"] if f < here], int) for r in own]
        seen = np.unique(np.concatenate(before))
        has = np.zeros((len(own), len(seen)), np.float32)
        for i, fs in enumerate(before):
            has[i, np.searchsorted(seen, fs)] = 1
        linked &= has @ has.T == 0
        root = np.arange(len(own))
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], len(own)).min(1))
            if (least == root).all():
                break
            root = least[least]
        counts = linked @ copies
        yield from ((int(ids[i]), int(counts[i]), int(ids[root[i]])) for i in np.flatnonzero(counts))


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, rows = None, []

    def found() -> pa.RecordBatch:
        out = list(links_in_block(rows)) if len(rows) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in range(3)], ["vec_id", "n", "near"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] != block:
                yield found()
                rows = []
            block = row["block"]
            rows.append(row)
    yield found()


def vector_groups(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id integer, embedding, label).

    Rows with a null label and vectors that are null, zero or partly null or non-finite have no
    links. Vectors of different lengths are never linked. Rows that repeat a vec_id share links; a
    null vec_id has a null component_id and is not kept.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    signed = saved(vectors.mapInArrow(sign, "vec_id long, vector binary"), "vectors")
    known = signed.where("vector is not null and vec_id is not null")
    first = saved(known.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "first")
    # As many filters as a sixteenth of the vectors, so that the vectors in one filter do not grow with the table.
    words = int(max(16, first.count() ** 0.5 / 4))

    chosen = vectors.join(first.select("vec_id", "copies").groupBy("vec_id").agg(F.max("copies").alias("copies")), "vec_id").where("label is not null")
    usable_rows = chosen.where(F.size("embedding") > 0).where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).where(F.exists("embedding", lambda x: x != 0))
    decoded = saved(usable_rows.dropDuplicates().mapInArrow(decode(words), "vec_id long, label string, copies long, filters array<long>, unit binary"), "decoded")
    spread = decoded.select("*", F.explode("filters").alias("filter"))
    lots = saved(decoded.select("label", F.explode("filters").alias("filter")).groupBy("label", "filter").agg(F.count("*").alias("n")).where("n > 1"), "lots")
    parts = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("vec_id"), parts)
    low, high = F.least(own, F.col("other")), F.greatest(own, F.col("other"))
    dealt = spread.join(lots, ["label", "filter"]).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    dealt = dealt.select("vec_id", "copies", "filters", "unit", "filter", F.xxhash64("label", "filter", low, high).alias("block"), (own > low).cast("int").alias("side"))
    links = saved(dealt.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "vec_id long, n long, near long"), "links")

    roots = linked_groups(links.select(F.col("vec_id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("id", "vec_id")
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = first.join(counts, "vec_id", "left").join(roots, "vec_id", "left")
    groups = saved(groups.select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("group")), "groups")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("group", "vec_id"))
    joined = signed.join(groups, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return vector_groups(read_table(spark, data_dir, "embeddings"))
