"""The corpus pipeline: from raw documents to a mixed, clean training corpus.

Each stage works on all documents that the one before kept. Stages are written as Parquet tables
in the shared checkpoint folder, so a lost executor never costs more than the stage at hand.

Null and empty texts are neither toxic nor copies of each other; only the source mix may leave them
out. Rows that repeat a document are judged alike. Without documents, every stage returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stadtlab.llm import benchmark_leaks, mixing, near_copies, repeats, toxicity
from stadtlab.llm.tables import saved
from stadtlab.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.reject_toxic(spark, docs, data_dir)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_copies.keep_one_of_each(spark, docs, data_dir)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has."""
    return repeats.drop_repeats(spark, docs, data_dir)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return benchmark_leaks.drop_leaks(spark, docs, data_dir)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target shares."""
    return mixing.mix_documents(spark, docs, data_dir)


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
