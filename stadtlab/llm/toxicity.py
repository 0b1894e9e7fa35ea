"""Toxic passages: maximum-scoring segments of token log-odds, calibrated with extreme-value statistics.

1. Token counts in toxic and in clean labelled texts give each token a log-odds ratio with a
   Dirichlet prior. Its standard error is taken off and the rest is cut at one, so that rare
   and common words do not count. Tokens are hashed into a table of fixed size, which is broadcast.
2. Every other token costs ``DRIFT``. One scan over the tokens finds all maximal segments with a
   positive sum. By chance, a text of n tokens has about n * exp(-rate * sum) such segments; those
   expected less than once are toxic passages.
3. The best segment's surprise, and that of further passages, become a probability by a logistic
   curve fitted to the labelled texts.

Only the labels and the text are read. Null and empty texts have no passage and get the lowest score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stadtlab.llm.words import PUNCTUATION, Words, texts, words
from stadtlab.sources.tables import read_table

BUCKET_BITS = 18
DRIFT = 0.25
PRIOR_SHARE = 0.1
#: Standard errors taken off each log-odds ratio.
DOUBT = 1.0
#: Smallest log-odds ratio that counts; with less, a token says too little about a passage.
LEAST_GAIN = 1.0
#: Labelled texts that the model is fitted on at most, taken in hash order of their ids.
MAX_LABELLED = 40_000
NO_PASSAGE = -12.0


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores by hash bucket, the decay rate of chance segments, and the logistic curve (slope, intercept)."""

    scores: np.ndarray
    rate: float
    curve: tuple[float, float] = (1.0, 0.0)


def buckets(found: Words) -> np.ndarray:
    return (found.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def segments(places: np.ndarray, gains: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, last, sum), in linear time; tokens between ``places`` cost DRIFT each.

    ``stack`` holds candidate segments with the running total before (low) and after (high) each.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, before = 0.0, -1
    for place, gain in zip(places.tolist(), gains.tolist(), strict=True):
        low = total - DRIFT * (place - before - 1)
        first, last, high = place, place, low + gain
        total, before = high, place
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= low:
                k -= 1
            if k < 0 or stack[k][3] >= high:
                break
            first, low = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, last, low, high))
    return [(a, b, high - low) for a, b, low, high in stack]


def scan(column: pa.Array, model: ToxicityModel) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
    """For each text, its evidence of toxicity and its passages as (first byte, end byte, surprise)."""
    for text in texts(column):
        found = words(text, PUNCTUATION)
        gains = model.scores[buckets(found)]
        hits = np.flatnonzero(gains > 0)
        cuts = np.searchsorted(hits, found.offsets)
        for i in range(len(found.offsets) - 1):
            own = hits[cuts[i] : cuts[i + 1]]
            if not len(own):
                yield NO_PASSAGE, []
                continue
            n, start = found.offsets[i + 1] - found.offsets[i], text.offsets[i]
            parts = [(a, b, model.rate * s - np.log(n)) for a, b, s in segments(own, gains[own] - DRIFT)]
            passages = [(int(found.starts[a] - start), int(found.ends[b] - start), float(x)) for a, b, x in parts if x > 0]
            best = max(x for _, _, x in parts)
            rest = sum(x for _, _, x in passages) - max(best, 0)
            yield float(max(best + rest, NO_PASSAGE)), passages


def token_counts(labelled: DataFrame) -> np.ndarray:
    """Tokens in clean (row 0) and toxic (row 1) texts by hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            toxic = np.asarray(batch["toxic"])
            for text in texts(batch["text"]):
                found = words(text, PUNCTUATION)
                label = np.repeat(toxic[text.first : text.first + len(text.offsets) - 1], np.diff(found.offsets))
                for k in (0, 1):
                    total[k] += np.bincount(buckets(found)[label == k], minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(total.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[0, used], total[1, used])], ["bucket", "clean", "toxic"])

    each = labelled.mapInArrow(count, "bucket long, clean long, toxic long")
    # One row for each bucket of the fixed table at most.
    rows = each.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    out = np.zeros((2, 1 << BUCKET_BITS))
    out[:, rows["bucket"].to_numpy(np.int64)] = rows[["clean", "toxic"]].to_numpy(float).T
    return out


def token_scores(counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shrunken log-odds of toxic against clean text by bucket, and the rate of chance segments in clean text."""
    if not counts.sum(1).all():
        return np.zeros(counts.shape[1]), 1.0
    prior = PRIOR_SHARE * counts.sum(0)
    clean, toxic = counts + prior
    seen = clean > 0
    scores = np.zeros(counts.shape[1])
    odds = np.log(toxic[seen] / (toxic.sum() - toxic[seen] + 1)) - np.log(clean[seen] / (clean.sum() - clean[seen] + 1))
    scores[seen] = np.maximum(0, odds - DOUBT * np.sqrt(1 / toxic[seen] + 1 / clean[seen]))
    scores[scores < LEAST_GAIN] = 0
    share, gain = clean / clean.sum(), scores - DRIFT
    low, high = 0.0, 1.0
    while share @ np.exp(high * gain) < 1 and high < 64:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * gain) < 1 else (low, middle)
    return scores, (low + high) / 2


def logistic_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a small penalty on the slope."""
    x = np.stack([evidence, np.ones(len(evidence))], 1)
    at = np.array([0.1, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - toxic) + [0.1 * at[0], 0.01 * at[1]]
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.01])
        step = np.linalg.solve(bend, slope)
        at = at - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(at[0], 0.0)), float(at[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the model to labelled texts: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Null ids and null labels are left out; a doc_id with several labels counts as toxic if one says so.
    ``max_labelled`` bounds the labelled texts used, and with them what is broadcast and collected.
    """
    marks = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "toxic")
    scores, rate = token_scores(token_counts(labelled))
    model = ToxicityModel(scores, rate)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [round(x, 1) for x, _ in scan(batch["text"], model)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch["toxic"]], ["evidence", "toxic"])

    known = labelled.mapInArrow(tally, "evidence double, toxic int").toPandas()
    if known["toxic"].nunique() < 2:
        return ToxicityModel(scores, rate, (1.0, 0.0))
    return ToxicityModel(scores, rate, logistic_curve(known["evidence"].to_numpy(), known["toxic"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *columns: str) -> DataFrame:
    """``columns`` of every row with ``toxicity`` (0 to 1) and ``passages`` (first byte, end byte, surprise) of its whole text."""
    kept = docs.select(*columns, F.col("text").alias("_scanned"))
    added = StructType.fromDDL("toxicity double, passages array<struct<start: long, end: long, surprise: double>>")
    schema = StructType([*docs.select(*columns).schema.fields, *added.fields])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, intercept = shared.value.curve
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())]))
        for batch in batches:
            found = list(scan(batch.column(batch.num_columns - 1), shared.value))
            p = 1 / (1 + np.exp(-np.clip(slope * np.array([x for x, _ in found], float) + intercept, -700, 700)))
            passages = pa.array([[{"start": a, "end": b, "surprise": x} for a, b, x in own] for _, own in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(p, pa.float64()), passages], [*batch.schema.names[:-1], "toxicity", "passages"])

    return kept.mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents, by checksum of the id, is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model, "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages")


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not toxic, by a model fitted to all labels."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, *docs.columns).where("toxicity < 0.5").select(*docs.columns)
