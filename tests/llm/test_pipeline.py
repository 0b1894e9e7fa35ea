import corpus_pipeline
from tests.llm.rows import prose


def test_each_stage_takes_out_what_it_should(spark, tmp_dir):
    # Made-up insults stand for toxic words.
    texts = [prose(60, i) for i in range(40)] + [f"{prose(30, 100 + i)} {'vilegrolk snervrot ' * 8}" for i in range(20)]
    near, passage, item = texts[0].split(), " ".join(texts[1].split()[:20]), prose(20, 300)
    near[30] = "changed"
    texts += [" ".join(near), f"{prose(60, 200)} {passage}", f"{prose(60, 201)} {item}", None, "", ""]
    docs = spark.createDataFrame([(i, text, "a", len(text or "")) for i, text in enumerate(texts)], "doc_id long, text string, source string, n_chars int")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, int(40 <= i < 60)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")

    out = corpus_pipeline.run(spark, tmp_dir)
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert set(got) == {*range(40), 61, 63, 64, 65} and out.count() == len(got)
    assert all(got[i] == texts[i] for i in (*range(40), 63, 64, 65))
    assert got[61].startswith(prose(60, 200)) and passage not in got[61]

    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, tmp_dir)
        assert none.collect() == []
