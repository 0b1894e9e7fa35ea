import hashlib

import pytest

from stadtlab.llm import near_copies
from stadtlab.llm.benchmark_leaks import drop_leaks, find_leaks
from stadtlab.llm.near_copies import keep_one_of_each, links_in_block, near_copy_groups, shingle_sets
from stadtlab.llm.repeats import cut_repeats, drop_repeats
from stadtlab.llm.tables import linked_groups, saved
from tests.llm.rows import corpus, grouped, prose, shingles

SCHEMA = "doc_id long, text string, source string, keys int, marks string, hash int, version string, place string"


@pytest.fixture(scope="module")
def docs(spark):
    """The corpus, with columns named like those that the operators add."""
    return spark.createDataFrame([(*row, 1, "x", 2, "y", "z") for row in corpus()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_chains_and_stars_become_groups(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    got = dict(linked_groups(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 120)}


def test_near_copies_match_all_pairs(spark, docs, no_docs):
    sets = {i: shingles(text) for i, text, _ in corpus() if i is not None}
    expected = grouped(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = near_copy_groups(docs).collect()
    assert len(got) == len(corpus())
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {i: (len(sets[i]), expected[i]) for i in sets}
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    assert near_copy_groups(no_docs).collect() == []
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {None, *(i for i in sets if expected[i] == i)}


def test_no_table_holds_a_row_for_each_lot_of_a_document(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(near_copies, "saved", lambda df, name: tables.append(saved(df, name)) or tables[-1])
    texts = [(i, " ".join(f"w{i}-{k}" for k in range(20))) for i in range(50)]
    assert near_copy_groups(spark.createDataFrame(texts, "doc_id long, text string")).count() == 50
    assert max(table.count() for table in tables) == 50


def test_large_lots_are_compared_exactly():
    import numpy as np
    import pyarrow as pa

    base = prose(60, 8).split()
    texts = [" ".join(base[: 60 - i] + prose(i, 100 + i).split()) for i in range(30)]
    sets = list(shingle_sets(pa.array(texts)))
    found = grouped(list(range(30)), lambda a, b: (a, b) in pairs or (b, a) in pairs) if (pairs := set(links_in_block(np.arange(30), np.zeros(30, int), sets))) else {}
    own = [shingles(t) for t in texts]
    assert found == grouped(list(range(30)), lambda a, b: 100 * len(own[a] & own[b]) >= 80 * len(own[a] | own[b]))


def test_repeats_match_a_scan_over_all_strings(spark, docs, no_docs):
    rows = sorted({(i if i is not None else 1 << 62, text or "") for i, text, _ in corpus()})
    first: dict[bytes, int] = {}
    expected = {}
    for i, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(x for x, cut in zip(data, gone, strict=True) if not cut)
        spans = sum(1 for before, cut in zip(b"\0" + bytes(gone), gone, strict=False) if cut and not before)
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    got = cut_repeats(docs, "doc_id", "marks").collect()
    assert len(got) == len(corpus())
    for r in got:
        i = 1 << 62 if r["doc_id"] is None else r["doc_id"]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) == expected[i]
    assert cut_repeats(no_docs, "doc_id").collect() == []
    cleaned = drop_repeats(spark, docs, "")
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert cleaned.columns == docs.columns and texts[0] == corpus()[0][1] and 1 not in texts and texts[8] is None


def test_passages_between_ever_new_words_are_cut_exactly(spark):
    # More documents than share a trigger elsewhere, so that its strings are dealt out one by one.
    passage = prose(12, 11)
    texts = [f"{prose(2, 9000 + i)} {passage} {prose(2, 20000 + i)}".encode() for i in range(1500)]
    first: dict[bytes, int] = {}
    kept = {}
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first.setdefault(text[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        kept[i] = bytes(x for x, cut in zip(text, gone, strict=True) if not cut)
    docs = spark.createDataFrame([(i, x.decode()) for i, x in enumerate(texts)], "doc_id long, text string").repartition(7)
    assert {r["doc_id"]: bytes(r["kept"]) for r in cut_repeats(docs, "doc_id").collect()} == kept


def test_phrases_with_like_hashes_are_not_cut(spark):
    # Made up for the test: one trigger in other letters, with content hashes that agree in their lower 32 bits.
    texts = ["fphtlobcfmynjjgieqepeoqosriapozfsyyddbrgdntxxvxrjt", "bdyhquprilmveicieqepeoqosriapozfsyyucoyacusatnzkwq"]
    got = cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id").collect()
    assert {r["doc_id"]: r["kept"].decode() for r in got} == dict(enumerate(texts))


def test_leaks_match_all_pairs(spark, docs, no_docs, tmp_dir):
    shared = corpus()[5][1].split()[:60]
    items = [(1, " ".join(shared)), (2, " ".join(shared[:30] + ["other"] * 5)), (3, "one"), (4, ""), (5, None), (6, " ".join(shared[:20] + prose(20, 9).split()))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {
        (i, k, len(shingles(item)), len(shingles(item) & shingles(text)))
        for i, text, _ in corpus()
        for k, item in items
        if shingles(item) and 100 * len(shingles(item) & shingles(text)) >= 80 * len(shingles(item))
    }
    got = find_leaks(docs, benchmark).select("doc_id", "item_id", "item_size", "shared").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected and {k for _, k, *_ in expected} == {1, 2, 3}
    assert find_leaks(no_docs, benchmark).collect() == [] and find_leaks(docs, benchmark.limit(0)).collect() == []
    benchmark.write.parquet(f"{tmp_dir}/benchmark.parquet")
    left = drop_leaks(spark, docs, tmp_dir)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == sorted(str(i) for i, *_ in corpus() if i not in {x[0] for x in expected})
