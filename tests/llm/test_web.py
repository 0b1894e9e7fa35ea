import hashlib

import numpy as np

from stadtlab.llm.similar_vectors import filter_finder, vector_groups
from stadtlab.llm.url_filter import judge_pages, spread
from stadtlab.llm.web_archive import find_captures, read_records, url_key, write_archives, write_index
from stadtlab.session import scratch_path
from tests.llm.rows import grouped, prose


def test_archive_round_trip(spark):
    long = "<p>" + prose(50, 1) + " é</p>"
    rows = [(5, "http://a.org/x", long), (3, "http://b.a.org/x y\n", long), (9, None, long), (1, "http://a.org/x", "short"), (2, "http://a.org/x", "short"), (4, "", None), (7, "http://c.net", "")]
    pages = spark.createDataFrame(rows * 1 + [(100 + i, "http://hot.org/", prose(30, i)) for i in range(1500)], "page_id long, url string, html string")
    folder = scratch_path(spark, "archive")
    shards = write_index(write_archives(pages, folder), folder)
    got = {r["page_id"]: r for r in read_records(find_captures(pages, shards, folder), folder).collect()}
    assert len(got) == pages.count()
    for page in pages.collect():
        r, data = got[page["page_id"]], (page["html"] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        first = 3 if page["html"] == long else page["page_id"]
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == page["page_id"] else ("revisit", 3))
        assert r["payload"] == (data if r["record_type"] == "response" else None)
    one = find_captures(pages.where("page_id = 5"), shards, folder)
    assert sorted(r["page_id"] for r in read_records(one, folder).collect()) == [1, 2, 5]
    assert url_key("http://www.A.org/x?y") == "org,a,www)/x?y"


def test_rules_and_spread_verdicts(spark):
    link = '<a href="https://bad.net/es/1">x</a>'
    rows = [
        (1, "http://x.com/a", ""), (2, "https://www.example.com/en/1?q", ""), (3, "http://EXAMPLE.com/en/", ""), (4, "http://bad.net/es/1", ""),
        (5, "http://linker.org/", link), (6, "http://alone.org/#top", None), (7, None, ""), (8, "no scheme", ""), (9, "http://x.com", ""), (10, "http://notexample.com/en/1", ""),
    ]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: ("x.com", "/a", "com/", "allow"), 2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 3: ("example.com", "/en/", "example.com/en/", "block"),
        4: ("bad.net", "/es/1", "net/es/", "block"), 5: ("linker.org", "/", None, "block"), 6: ("alone.org", "/", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("x.com", "", None, "allow"), 10: ("notexample.com", "/en/1", "com/", "allow"),
    }


def test_distrust_reaches_the_start_of_a_long_chain(spark):
    links = [(i, f"http://h{i}.org/", f'<a href="http://h{i + 1}.org/">x</a>') for i in range(30)]
    pages = [*links, (30, "http://h30.org/", '<a href="http://bad.net/es/">x</a>'), (31, "http://bad.net/es/1", None), (32, "http://h99.org/", None)]
    pages = spark.createDataFrame([(*row, "old") for row in [*pages, pages[0]]], "page_id long, url string, html string, trust string")
    got = judge_pages(pages)
    assert sorted((r["page_id"], r["verdict"]) for r in got.collect()) == sorted([*((i, "block") for i in [0, *range(32)]), (32, "allow")])
    assert got.columns.count("trust") == 1 and judge_pages(pages.limit(0)).collect() == []


def test_ranks_match_the_solved_equations(spark):
    draw = np.random.default_rng(3)
    n = 25
    share = draw.random((n, n)) * (draw.random((n, n)) < 0.12)
    share /= np.maximum(share.sum(1, keepdims=True), 1e-9)
    seed = np.where(np.arange(n) < 3, 0.5, 0.0)
    expected = np.linalg.solve(np.eye(n) - 0.85 * share.T, 0.15 * seed)
    links = [("trust", str(a), str(b), float(share[a, b])) for a, b in zip(*np.nonzero(share), strict=True)]
    seeds = spark.createDataFrame([("trust", str(i), 0.5) for i in range(3)], "kind string, host string, seed double")
    got = {int(r["host"]): r["rank"] for r in spread(spark.createDataFrame(links, "kind string, a string, b string, share double"), seeds).collect()}
    assert set(got) == set(np.flatnonzero(expected > 1e-12).tolist())
    assert all(abs(rank - expected[i]) <= 2e-3 * expected[i] for i, rank in got.items())


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 16))
    vectors = [(centres[i % 30] + 0.1 * draw.standard_normal(16)).tolist() for i in range(300)]
    rows = [(i, x, i % 30 % 3) for i, x in enumerate(vectors)] + [(300, vectors[0], 0), (301, vectors[0], None), (302, None, 1), (303, [0.0] * 16, 1), (304, [1.0, None], 1), (305, [float("nan")] * 16, 1)]
    got = {r["vec_id"]: r for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(x) / np.linalg.norm(x) for i, x, label in rows[:301]}
    linked = {(a, b) for a in unit for b in unit if a != b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98}
    found = sum(r["n_links"] for r in got.values())
    assert len(got) == len(rows) and 0.97 * len(linked) <= found <= len(linked) and linked
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(301, 306))
    expected = grouped(list(unit), lambda a, b: (a, b) in linked)
    assert sum(got[i]["component_id"] == expected[i] for i in unit) >= 0.97 * len(unit)


def test_similar_vectors_share_filters_at_every_code_size():
    draw = np.random.default_rng(5)
    for words in (16, 64, 256, 1024, 4096):
        filters, missed = filter_finder(words), 0
        for _ in range(3000):
            x, y = np.linalg.qr(draw.standard_normal((64, 2)))[0].T
            missed += not np.intersect1d(filters(x), filters(0.98 * x + (1 - 0.98**2) ** 0.5 * y)).size
        assert missed <= 1, words
