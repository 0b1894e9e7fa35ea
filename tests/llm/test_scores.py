import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stadtlab.llm.language_model import score_documents
from stadtlab.llm.licences import FULL_TEXTS, LEAST, NOTICES, Templates, find_notices
from stadtlab.llm.mixing import mix_sources, source_targets
from stadtlab.llm.toxicity import DRIFT, fit_toxicity, score_toxicity, segments
from tests.llm.rows import corpus, prose, tokens


def test_segments_match_the_definition():
    import random

    import numpy as np

    draw = random.Random(3)
    for _ in range(50):
        n = draw.randint(1, 40)
        places = sorted(draw.sample(range(n), draw.randint(1, n)))
        gains = [draw.choice([0.3, 1.0, 2.5]) for _ in places]
        scores = [-DRIFT] * n
        for place, gain in zip(places, gains, strict=True):
            scores[place] = gain

        def largest(low, high):
            """Take the best segment, then go on left and right of it."""
            found = max(((sum(scores[a : b + 1]), -(b - a), a, b) for a in range(low, high) for b in range(a, high)), default=(0,))
            return [*largest(low, found[2]), (found[2], found[3], round(found[0], 6)), *largest(found[3] + 1, high)] if found[0] > 1e-9 else []

        assert [(a, b, round(x, 6)) for a, b, x in segments(np.array(places), np.array(gains))] == largest(0, n)


def test_toxicity_finds_held_out_texts(spark):
    # Made-up insults stand for toxic words.
    rows = [(i, prose(60, i) + (" you zorgface and blatherskite " if i % 5 == 0 else " ") + prose(30, -i), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 2] + [(i, toxic) for i, _, toxic in rows if i % 4 == 0] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs, model, "doc_id").collect()
    wrong = [r["doc_id"] for r in scored if (r["toxicity"] >= 0.5) != (r["doc_id"] % 5 == 0)]
    assert len(scored) == 400 and len(wrong) <= 8
    found = next(r for r in scored if r["doc_id"] == 10)["passages"]
    assert any("zorgface" in rows[10][1].encode()[p["start"] : p["end"]].decode() for p in found)
    odd = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert len({r["toxicity"] for r in score_toxicity(odd, model, "doc_id").collect()}) == 1
    assert 0 <= score_toxicity(odd, fit_toxicity(docs, labels.limit(0)), "doc_id").first()["toxicity"] <= 1


def test_word_model_beats_plain_counts(spark):
    rows = [(i, text) for i, text, _ in corpus()] + [(1000 + i, prose(200, i)) for i in range(60)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    learned = lambda i: i is None or zlib.crc32(str(i).encode()) % 5 != 1
    counts = Counter(w for i, text in rows if learned(i) for w in [*tokens(text), None])
    n, v = sum(counts.values()), len(counts)
    training = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 1, F.lit(True))
    got = score_documents(docs, training, "doc_id", "word").collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        words = [*tokens(texts[r["doc_id"]]), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert r["score"] < 0
    long = [r for r in got if (r["doc_id"] or 0) >= 1000]
    assert sum(r["score"] for r in long) > sum(r["base_score"] for r in long)


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(1 + i % 50, i), f"s{i % 7 if i % 2 else 0}") for i in range(700)] + [(i, text, source) for i, text, source in corpus()]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, target int")
    got = mix_sources(docs).collect()
    again = {(r["doc_id"], r["text"]): r["copies"] for r in mix_sources(docs.repartition(3)).collect()}
    assert len(got) == len(rows) and all(again[r["doc_id"], r["text"]] == r["copies"] <= 3 for r in got)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        assert r["size"] == len(tokens(r["text"]))
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    longest = {s: max(r["size"] for r in got if r["source"] == s) for s in sizes}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)
    assert mix_sources(docs.limit(0)).collect() == []


def test_further_copies_are_a_pareto_sample(spark):
    rows = [(i, prose(20 if i % 2 else 250, i % 40), "ab"[i % 3 == 0]) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    draw = (F.pmod(F.xxhash64(F.lit(7), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    got = mix_sources(docs).withColumn("draw", draw).collect()
    for source in "ab":
        own = [r for r in got if r["source"] == source]
        whole = int(own[0]["target"] / own[0]["source_size"])
        open_words, expected = own[0]["target"] - whole * own[0]["source_size"], set()
        # All documents sorted by random odds over inclusion odds, taken until the gap is filled.
        for r in sorted(own, key=lambda r: r["draw"] / (1 - r["draw"]) * (1 - r["chance"]) / r["chance"]):
            open_words -= r["size"]
            if open_words + r["size"] / 2 < 0:
                break
            expected.add(r["doc_id"])
        assert {r["doc_id"] for r in own if r["copies"] > whole} == expected and {r["copies"] for r in own} == {whole, whole + 1}
        short, long = ([r for r in own if (r["size"] < 200) == few] for few in (True, False))
        share_short, share_long = (sum(r["copies"] > whole for r in x) / len(x) for x in (short, long))
        assert short[0]["chance"] < long[0]["chance"] and share_short < share_long


def test_targets_refill_below_the_limit(spark):
    rows = [("a", 10, 5.0), ("b", 100, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0), (None, 50, 2.0)]
    got = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()}
    # 1,160 words: a, b and the null source stop at three times their size; c takes the rest.
    assert got == {"a": 30, "b": 300, "c": 680, "d": 0, None: 150}


def test_notices_are_found_by_line(spark):
    rows = [(1, "some text\nLicensed under the Apache License, Version 2.0\nmore"), (2, "released  under the MIT licence!"), (3, "a licence to thrill"), (4, ""), (None, None)]
    got = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["line"], r["licence"], r["similarity"]) for r in got] == [(1, 2, "Apache-2.0", 1.0), (2, 1, "MIT", 1.0)]


def test_notices_are_found_across_and_inside_lines(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"
    clause = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    header = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version."
    inside = "The tool that we wrote for this study last year is released under the MIT License. and can be had from the authors on request"
    rows = [(1, "Copyright 2020\n\n" + grant), (2, clause), (3, "#!/bin/sh\n" + header), (4, inside), (5, inside + "\n" + inside), (6, "Permission is granted to any person with a copy of the software")]
    rows += [(7, "A\n" + " ".join(dict(NOTICES)["ISC"].split()) + " B")]
    got = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["licence"]) for r in got) == [(1, 3, "MIT"), (2, 1, "BSD-3-Clause"), (3, 2, "GPL-2.0"), (4, 1, "MIT"), (5, 1, "MIT"), (5, 2, "MIT"), (7, 2, "ISC")]


def test_whole_licences_are_told_apart():
    templates = Templates(NOTICES, LEAST)
    for name in FULL_TEXTS:
        text = dict(NOTICES)[name]
        assert templates.find("Some words first.\n" + text.replace("COPYRIGHT HOLDER", "AUTHOR"))[0][:2] == (2, name)


def test_notices_of_other_versions_are_not_reported():
    templates = Templates(NOTICES, LEAST)
    others = ["Licensed under the Apache License, Version 1.1", "Licensed under CC BY-SA 3.0.", "This work is licensed under the GNU General Public License, version 1.", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."]
    assert [templates.find(f"Some words. {x} And more words follow.") for x in others] == [[]] * 4
    known = {"Licensed under the Apache License, Version 2.0": "Apache-2.0", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "This work is licensed under the GNU General Public License, version 3": "GPL-3.0", "This work is licensed under the GNU General Public License, v2": "GPL-2.0"}
    assert [[name for _, name, _ in templates.find(f"Some words. {x}. And more.")] for x in known] == [[x] for x in known.values()]
