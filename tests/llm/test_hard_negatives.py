import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stadtlab.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, block int, score string"


def mined(rows: list[tuple]) -> set[tuple]:
    """Hard negatives by comparing every anchor with all rows."""
    known = {}
    for i, label, x in sorted((r for r in rows if None not in r and r[2]), key=lambda r: r[:3]):
        known.setdefault(i, (label, x))
    found = set()
    for a, (label, x) in known.items():
        if a % 5:
            continue
        scores = [(-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, (other, y) in known.items() if i != a and len(y) == len(x)]
        scores.sort()
        for p, positive, _ in [s for s in scores if s[2] == label][: hn.POSITIVES]:
            negatives = [(-s, i) for s, i, other in scores if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            found |= {(a, positive, rank + 1, i, -p, s) for rank, (s, i) in enumerate(negatives[: hn.NEGATIVES])}
    return found


@pytest.mark.parametrize("large", [1, 1 << 27])
def test_negatives_match_all_pairs(spark, monkeypatch, large):
    draw = random.Random(3)
    rows = [(i, draw.choice([1, 1, 2, 3]), [draw.randint(-2, 6) * large for _ in range(4)]) for i in range(400)]
    # Ties, repeated rows, a shared id, odd lengths, and rows that take no part.
    rows += [(i, 2, [3 * large, large, large, 0]) for i in range(400, 430)]
    rows += [rows[0], (5, 0, [large] * 4), (500, 1, [large] * 3), (505, 2, [large] * 3), (510, None, [1] * 4), (None, 1, [1] * 4), (515, 1, None), (520, 1, []), (525, 1, [0] * 4)]
    monkeypatch.setattr(hn, "BLOCK", 64)
    got = hn.hard_negatives(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), F.col("vec_id") % 5 == 0).collect()
    expected = mined(rows)
    assert len(got) == len(expected) > 500 and {tuple(r) for r in got} == expected


def test_search_leaves_out_nodes_and_keeps_ties():
    draw = np.random.default_rng(5)
    centres = draw.integers(-300, 300, (40, 8))
    rows = np.concatenate([centres[i] + draw.integers(-9, 9, (200, 8)) for i in range(40)])
    index = hn.tree(rows, np.arange(len(rows)), np.zeros(len(rows), int))
    visited = []

    def fits(ids, labels):
        visited.append(len(ids))
        return np.ones(len(ids), bool)

    everything = np.array([(np.iinfo(np.int64).min, np.iinfo(np.int64).max)])
    found = hn.search(index, centres[7], fits, everything, 5)[0]
    scores = sorted(zip((-(index.rows @ centres[7])).tolist(), index.ids.tolist(), strict=True))[:5]
    assert found == [(-s, i) for s, i in scores]
    assert sum(visited) < len(rows) / 4


def test_no_vectors_have_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_vectors_become_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    got = spark.createDataFrame(rows, "x array<float>").select(hn.whole_numbers(F.col("x")).alias("y")).collect()
    assert [r["y"] for r in got] == [[128, -1], None, None, None, None, []]
