"""Mixing sources to target weights by Pareto order sampling.

A source that is to give r times its own size gives every document floor(r) whole copies. The rest
of its target is a sample of further copies with unequal chances: each document draws a random number
u from its id and ranks by odds(u) / odds(p), where p is its own chance of one more copy. Texts of few
words, such as stubs and menus, have lower odds than others of their source. Documents are taken in
rank order until the words reach the target, so a source always meets it to within about half a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stadtlab.llm.tables import saved
from stadtlab.sources.tables import read_table

MAX_COPIES = 3
CYCLE = (5.0, 2.0, 1.0)
#: Texts of fewer words have odds of a further copy in proportion to their words; all others have equal odds.
FULL_ODDS_WORDS = 200
#: Ranks are first summed in this many cells, and the cell at the cut again in as many.
CELLS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Give the sources, by code point and null last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, (place % len(cycle)).cast("int")))


def source_targets(sources: DataFrame, most: float = MAX_COPIES) -> DataFrame:
    """Share the words of all ``sources`` (source, source_size, weight) out by weight, as ``target``.

    No source gets more than ``most`` times its size. The excess goes to the others by weight until
    none is above. That equals filling all at one level of words per weight. For each source, in the
    order in which they are full, ``level`` is what remains if those before it are full; the highest
    one that its source can hold is the answer.
    One row per source is sorted in one task.
    """
    known = sources.withColumns({"limit": F.col("source_size") * F.lit(float(most)), "full_at": F.col("source_size") * F.lit(float(most)) / F.col("weight")})
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = known.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join one row per source to ``rows``; a null source matches the null source."""
    renamed = sources.withColumnRenamed("source", "_source")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def cut_offs(ranked: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per source, the rank up to which ``ranked`` (source, size, rank in 0..1) is taken to fill ``gaps`` (source, gap).

    Words are summed by cell of ranks, and inside the cell that holds the cut again, so that only
    the few rows of one small cell are sorted. A source with a gap of 0 has no row.
    """
    found = gaps.where("gap > 0").select("source", F.col("gap").alias("open"), F.lit(0.0).alias("low"))
    width = 1.0
    for _ in range(2):
        width /= CELLS
        inside = with_source(ranked, found)
        inside = inside.where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + width * CELLS))
        cell = F.least(F.floor((F.col("rank") - F.col("low")) / width), F.lit(CELLS - 1))
        sums = inside.groupBy("source", "low", "open", cell.alias("cell")).agg(F.sum("size").alias("size"))
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
        reached = sums.withColumn("so_far", so_far).where(F.col("so_far") >= F.col("open"))
        first = reached.groupBy("source").agg(F.min(F.struct("cell", "so_far", "size", "open", "low")).alias("x"))
        found = saved(first.select("source", (F.col("x.open") - F.col("x.so_far") + F.col("x.size")).alias("open"), (F.col("x.low") + F.col("x.cell") * width).alias("low")), "cells")
    inside = with_source(ranked, found)
    inside = inside.where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + width)).groupBy("source", "low", "open", "rank").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    taken = inside.withColumn("so_far", so_far).where(F.col("so_far") - F.col("size") / 2 <= F.col("open"))
    last = taken.groupBy("source").agg(F.max("rank").alias("rank"))
    return with_source(found, last, "left").select("source", F.coalesce("rank", F.col("low") - 1e-18).alias("cut"))


def odds(chance: Column) -> Column:
    return chance / (1 - chance)


def inclusion_chance(share: Column, size: Column, full: int = FULL_ODDS_WORDS) -> Column:
    """A document's chance of a further copy, where its source needs ``share`` (0 to 1) of its words again."""
    own = odds(F.greatest(share, F.lit(1e-12))) * F.greatest(F.least(size, F.lit(full)), F.lit(1)) / full
    return own / (1 + own)


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = CYCLE, most: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with ``size``, ``source_size``, ``target``, ``copies``, 0 to ``most``, and ``chance``.

    ``chance`` is the document's chance of the last, sampled copy; 0 where its source needs whole copies only.

    Copies depend on the ids, texts and sources only, so reruns agree. Rows alike in id and text
    are taken together. Null ids count as any other id; texts without words have size 0 and any
    number of copies. A null source is a source. Existing columns of the added names are replaced.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    measured = docs.withColumns({"size": word_count(F.col("text")), "_draw": draw})
    slim = saved(measured.select("source", "size", "_draw"), "sizes")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(cyclic_weights(sizes, cycle), most).withColumn("_whole", F.least(F.floor(ratio + 1e-12), F.lit(most)).cast("int"))
    targets = saved(targets.withColumn("_share", F.greatest(ratio - F.col("_whole"), F.lit(0.0))), "targets")

    chance = inclusion_chance(F.col("_share"), F.col("size"))
    ratio = odds(F.col("_draw")) / odds(chance)
    rank = ratio / (1 + ratio)
    joined = with_source(slim, targets).where("_share > 0")
    gaps = targets.select("source", (F.col("target") - F.col("source_size") * F.col("_whole")).alias("gap"))
    cuts = cut_offs(joined.select("source", "size", rank.alias("rank")), gaps)
    plan = saved(with_source(targets, cuts, "left"), "plan")

    out = with_source(measured.drop("source_size", "target", "copies", "chance"), plan)
    sampled = F.col("_share") > 0
    more = sampled & (rank <= F.coalesce("cut", F.lit(-1.0)))
    known = out.withColumns({"copies": F.col("_whole") + more.cast("int"), "chance": F.when(sampled, chance).otherwise(0.0)})
    return known.drop("_draw", "_whole", "_share", "cut")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that the mix takes of each, repeats counted."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies", "chance")


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: every document that is taken, once for each copy, numbered by ``copy``.

    A column of that name in ``docs`` is replaced.
    """
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select(*[c for c in docs.columns if c.lower() != "copy"], F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
