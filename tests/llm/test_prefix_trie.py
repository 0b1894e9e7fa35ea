import hashlib
import random

import pytest

from stadtlab.llm.prefix_trie import prefix_trie, threads

SCHEMA = "conv_id long, turn long, role string, text string, part int, hash string"


def nodes(turns: dict[int, tuple]) -> set[tuple]:
    """The trie by listing all prefixes of every conversation."""
    members: dict[tuple, list[int]] = {}
    for i, own in turns.items():
        for d in range(len(own) + 1):
            members.setdefault(own[:d], []).append(i)
    found = set()
    for path, ids in members.items():
        under = [p for p in members if p[: len(path)] == path]
        children = [p for p in under if len(p) == len(path) + 1]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in under)]
        gain = sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(turns[i]) == len(path))
        found.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves), gain, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_tie_and_null_turns_have_an_order(spark):
    rows = [(1, None, "u", "b"), (1, 0, None, "ü"), (1, 0, "u", None), (1, 0, "u", None), (None, 1, "u", "x"), (2, 1, "", "ü"), (3, 1, "ab", "c"), (4, 1, "a", "bc")]
    got = {r["conv_id"]: r["turns"] for r in threads(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1][0]["chars"] == 1 and sorted(x["chars"] for x in got[1][1:]) == [0, 0, 1]
    assert got[2][0]["hash"] in {x["hash"] for x in got[1]} and got[3] != got[4]


@pytest.mark.parametrize("parts", [1, 5, 40])
def test_nodes_match_all_prefixes(spark, parts):
    # Made-up chats: a frequent opening, one conversation repeated often, and some without turns.
    draw = random.Random(parts)
    turns = {i: tuple((draw.choice("ua"), draw.choice(["", "yes", "nö", "why?"])) for _ in range(draw.choice([0, 1, 2, 3, 6]))) for i in range(60)}
    turns |= {i: (("u", "hello"), ("a", "hi"), *turns[i - 100][:2]) for i in range(100, 160)}
    turns |= {i: (("u", "same"), ("a", "same"), ("u", "same")) for i in range(200, 260)}
    rows = [(i, d, *turn, 1, "x") for i, own in turns.items() for d, turn in enumerate(own)]
    table = threads(spark.createDataFrame(rows, SCHEMA))
    bare = spark.createDataFrame([(i, []) for i, own in turns.items() if not own], table.schema)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = prefix_trie(table.union(bare)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = nodes(turns)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie(threads(spark.createDataFrame([], SCHEMA))).collect() == []
