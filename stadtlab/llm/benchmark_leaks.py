"""Benchmark items inside documents: MinHash containment search over five-word shingles.

An item is contained if a document has at least 80% of the item's distinct shingles, however long
the document is. So a document lacks at most a fifth of them, and of any set one larger it has at
least one. Each item is therefore sketched by that many of its smallest shingle hashes.

A sketch of a fixed number of hashes would say little about a short item in a long document. So a
document is sketched by all of its hashes up to a limit: the highest hash in the sketches of the items
that it is long enough to contain. Items are partitioned by size for that, with one limit each. If an
item is contained, the two sketches share a hash, so no leak is missed. Documents that share one
are verified on all shingles of the items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.llm.tables import saved
from stadtlab.sources.tables import read_table

WIDTH = 5
PERCENT = 80


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words, lower-cased; with fewer words, one of the whole; without words or text, none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WIDTH + 1, F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WIDTH)))).otherwise(F.array().cast("array<bigint>"))

    return F.element_at(F.transform(F.array(words), runs), 1)


def item_sketches(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All shingles of the items (item_id, item_size, hash), and the sketches' hashes with the ``least`` size of their items."""
    sets = items.select("item_id", F.array_distinct(shingle_hashes(F.col("text"))).alias("hashes")).where(F.size("hashes") > 0)
    sets = sets.withColumn("item_size", F.size("hashes"))
    needed = (F.floor(F.col("item_size") * (100 - PERCENT) / 100) + 1).cast("int")
    searched = sets.select("item_size", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), needed)).alias("hash"))
    return sets.select("item_id", "item_size", F.explode("hashes").alias("hash")), searched.groupBy("hash").agg(F.min("item_size").alias("least"))


def sketch_limit(searched: DataFrame, n: Column) -> Column:
    """The highest hash in the sketch of a document with ``n`` shingles; NULL without items.

    Partition k holds the items of 2**k to 2**(k+1) - 1 shingles, so there are at most 31 limits.
    """
    rows = searched.groupBy(F.floor(F.log2("least")).cast("int").alias("k")).agg(F.max("hash").alias("hash")).collect()
    if not rows:
        return F.lit(None).cast("long")
    limits = [max((r["hash"] for r in rows if r["k"] <= k), default=-(1 << 63)) for k in range(max(r["k"] for r in rows) + 1)]
    largest = F.floor(F.log2(n * 100 / PERCENT)).cast("int")
    return F.get(F.array(*[F.lit(x).cast("long") for x in limits]), F.least(largest, F.lit(len(limits) - 1)))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, version, item_id, item_size, shared) for each item contained in a document.

    ``version`` is a hash of the text; rows alike in id and text appear once. Null and empty texts
    contain nothing, and items without words are in nothing. A null id is an id like others. An item
    of fewer than five words is found only as a whole text.
    """
    parts, searched = (saved(x, "items") for x in item_sketches(items))
    read = docs.select(F.xxhash64("text").alias("version"), shingle_hashes(F.col("text")).alias("hashes"))
    sketches = read.select("version", F.size("hashes").alias("n"), F.explode("hashes").alias("hash")).where(F.col("hash") <= sketch_limit(searched, F.col("n")))
    hits = sketches.join(searched, "hash")
    hits = saved(hits.where(F.col("n") * 100 >= F.col("least") * PERCENT).select("version").distinct(), "hits")

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).join(hits, "version")
    found = texts.select("doc_id", "version", F.explode(F.array_distinct(shingle_hashes(F.col("text")))).alias("hash")).join(parts, "hash")
    shared = found.groupBy("doc_id", "version", "item_id", "item_size").agg(F.countDistinct("hash").alias("shared"))
    return shared.where(F.col("shared") * 100 >= F.col("item_size") * PERCENT)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item with the documents that contain it."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "item_size", "shared", (F.col("shared") / F.col("item_size")).alias("containment"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    versions = saved(leaks.select(F.col("version").alias("_version")).distinct(), "leaks")
    return docs.join(versions, F.xxhash64("text") == F.col("_version"), "left_anti")
