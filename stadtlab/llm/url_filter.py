"""Filtering pages by URL: explicit rules first, then trust and distrust spread over the links between hosts.

Trust starts at hosts with pages that a rule allows and follows links: who is linked to by trusted
hosts is trusted. Distrust starts at hosts with blocked pages and goes against the links: who links
to blocked hosts is distrusted. A host and the domain above it count as linked both ways. Pages
without a rule are blocked where their host has more distrust than trust. Both spread until they
reach no further host and no rank changes notably, however long the chains of links are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.llm.tables import saved
from stadtlab.sources.tables import read_table

DAMPING = 0.85
#: Rounds of spreading between two written tables.
ROUNDS = 8
#: Spreading ends when no rank grew by a larger part of itself in that many rounds.
TOLERANCE = 1e-3


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """struct(length, rule, verdict) of the longest rule that fits, else null."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b, n): links from host a to another host b in ``pages`` (host, html), and each host with the domain above it."""
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"(?i)href\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"), F.lit(1))
    linked = pages.select(F.col("host").alias("a"), F.explode(targets).alias("b")).select("a", F.lower("b").alias("b"))
    linked = linked.groupBy("a", "b").agg(F.count("*").alias("n"))
    above = pages.select(F.col("host").alias("a")).distinct().select("a", F.regexp_extract("a", r"^[^.]+\.([^.]+\..+)$", 1).alias("b")).where("b <> ''")
    both = above.union(above.select("b", "a")).withColumn("n", F.lit(1).cast("long"))
    return linked.union(both).where("a <> '' and b <> '' and a <> b").groupBy("a", "b").agg(F.sum("n").alias("n"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: ``seeds`` (kind, host, seed) over ``links`` (kind, a, b, share), to (kind, host, rank).

    Ranks only grow from round to round, towards their final values.
    """
    start = seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("rank"))
    ranks = start.withColumn("settled", F.lit(False))
    while True:
        now = ranks.select("kind", "host", "rank")
        for _ in range(ROUNDS):
            moved = links.join(now.withColumnRenamed("host", "a"), ["kind", "a"]).select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
            now = moved.union(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        before = ranks.select("kind", "host", F.col("rank").alias("before"))
        settled = F.coalesce(F.col("rank") - F.col("before") <= F.col("rank") * TOLERANCE, F.lit(False))
        ranks = saved(now.join(before, ["kind", "host"], "left").select("kind", "host", "rank", settled.alias("settled")), "ranks")
        if ranks.where("not settled").isEmpty():
            return ranks.select("kind", "host", "rank")


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` (url, html, ...) with host, path, rule, verdict, trust and distrust.

    Hosts reached by neither trust nor distrust are allowed, and so are pages without a host: those
    with a null url or one without ``://``. Null html has no links. Repeated rows all stay and count
    each; no pages give no rows. Existing columns of the added names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("_fit", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("_fit.verdict")
    counts = judged.where("host <> ''").groupBy("host").agg(F.count("*").alias("n"), F.count_if(verdict == "allow").alias("trust"), F.count_if(verdict == "block").alias("distrust"))
    seeds = saved(counts.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust") / F.col("n"), F.lit("distrust"), F.col("distrust") / F.col("n"))).alias("kind", "seed")).where("seed > 0"), "seeds")
    found = saved(host_links(judged.select("host", "html")), "links")
    ways = found.select(F.lit("trust").alias("kind"), "a", "b", "n").union(found.select(F.lit("distrust"), "b", "a", "n"))
    total = ways.groupBy("kind", "a").agg(F.sum("n").alias("total"))
    ways = saved(ways.join(total, ["kind", "a"]).select("kind", "a", "b", (F.col("n") / F.col("total")).alias("share")), "ways")
    ranks = spread(ways, seeds).groupBy(F.col("host").alias("_host")).agg(*[F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])
    out = judged.drop("rule", "verdict", "trust", "distrust").join(saved(ranks, "trust"), F.col("host") == F.col("_host"), "left")
    spread_verdict = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return out.withColumns({"rule": F.col("_fit.rule"), "verdict": F.coalesce(F.col("_fit.verdict"), spread_verdict)}).drop("_fit", "_host")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page."""
    return judge_pages(read_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
