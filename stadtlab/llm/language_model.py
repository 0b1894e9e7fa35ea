"""Scoring documents with a gated recurrent language model over words.

Words are counted over the whole training corpus. The 1,024 most frequent, the end of a text among
them, are predicted one by one, in classes of 32. Every other word belongs to one of 64 classes by
its last letters, and shares its class's probability by its count, so that the model gives every
text a proper probability, unseen words included.

The network is trained in NumPy by truncated backpropagation: gradients stop at the edges of a
window, the state goes on. A first model learns from a few documents; then each task trains it on
all of its own, and the weights are averaged by words. Scoring carries the state through each whole
document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stadtlab.llm.tables import saved
from stadtlab.llm.words import LOWER, texts, words
from stadtlab.sources.tables import read_table

FREQUENT, IN_CLASS, ENDINGS, STATE = 1024, 32, 64, 16
CLASSES = FREQUENT // IN_CLASS + ENDINGS
END = np.int64(0)
WINDOW = 16
#: Words with at least this share of all are looked up in the tasks, so there are 2**21 at most. The rest are joined.
LOOKUP_SHARE = 2.0**-21
#: Documents that the first model learns from.
WARM_UP = 500

SHAPES = {"inputs": (FREQUENT + ENDINGS, 3 * STATE), "carry": (STATE, 3 * STATE), "classes": (STATE + 1, CLASSES), "members": (FREQUENT // IN_CLASS, STATE + 1, IN_CLASS)}
Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Common words (sorted keys and counts), the most frequent of them, and sizes of the word classes."""

    keys: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    tokens: int
    types: int
    class_logs: np.ndarray


def word_keys(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, offsets) of some whole texts: each word and one end for each text. The low 6 bits tell the ending."""
    for text in texts(column):
        found = words(text)
        low = LOWER[text.data].astype(np.int64)
        tail = sum(np.where(found.ends - k >= found.starts, low[np.maximum(found.ends - k, 0)], 0) * f for k, f in ((1, 7), (2, 131), (3, 1031)))
        keys = (found.hashes.view(np.int64) & ~np.int64(ENDINGS - 1)) | (tail * 40503 >> 8) % ENDINGS
        n = len(found.offsets) - 1
        out = np.full(len(keys) + n, END)
        out[np.arange(len(keys)) + np.repeat(np.arange(n), np.diff(found.offsets))] = keys
        yield out, found.offsets + np.arange(n + 1)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["word", "n"])

    for batch in batches:
        for keys, _ in word_keys(batch["text"]):
            held.append(keys)
            size += len(keys)
            if size > 8_000_000:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def step(weights: Weights, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One word for every lane: the new state and what backpropagation needs."""
    given, carried = weights["inputs"][word], state @ weights["carry"]
    gates = sigmoid(given[:, : 2 * STATE] + carried[:, : 2 * STATE])
    reset, keep = gates[:, :STATE], gates[:, STATE:]
    new = np.tanh(given[:, 2 * STATE :] + reset * carried[:, 2 * STATE :])
    return new + keep * (state - new), reset, keep, new, carried[:, 2 * STATE :]


def outputs(weights: Weights, states: np.ndarray, target: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None, Weights]:
    """Log-probability of each target, and the gradients of their sum for the states and output weights."""
    ones = np.concatenate([states, np.ones((len(states), 1), np.float32)], 1)
    kind = np.where(target < FREQUENT, target // IN_CLASS, target - FREQUENT + FREQUENT // IN_CLASS)
    rows = np.arange(len(target))
    odds = np.exp(ones @ weights["classes"])
    total = odds.sum(1)
    logs = np.log(odds[rows, kind] / total)
    grads: Weights = {}
    back = None
    if learn:
        slope = -odds / total[:, None]
        slope[rows, kind] += 1
        grads = {"classes": ones.T @ slope, "members": np.zeros(SHAPES["members"], np.float32)}
        back = slope @ weights["classes"].T
    order = np.argsort(kind, kind="stable")
    ends = np.searchsorted(kind[order], np.arange(FREQUENT // IN_CLASS + 1))
    for k in np.flatnonzero(np.diff(ends)):
        own = order[ends[k] : ends[k + 1]]
        member, at = target[own] % IN_CLASS, np.arange(len(own))
        odds = np.exp(ones[own] @ weights["members"][k])
        total = odds.sum(1)
        logs[own] += np.log(odds[at, member] / total)
        if learn:
            slope = -odds / total[:, None]
            slope[at, member] += 1
            grads["members"][k] = ones[own].T @ slope
            back[own] += slope @ weights["members"][k].T
    return logs, None if back is None else back[:, :STATE], grads


def first_weights(seed: int = 5) -> Weights:
    draw = np.random.default_rng(seed)
    return {k: (draw.standard_normal(shape) * 0.1).astype(np.float32) for k, shape in SHAPES.items()}


def train(weights: Weights, stream: np.ndarray, rate: float = 0.01) -> Weights:
    """Follow one long sequence of texts, each ending with END (0), in parallel lanes."""
    lanes = int(np.clip(len(stream) // 6000, 8, 512))
    steps = (len(stream) - 1) // lanes
    if steps < 1:
        return weights
    before = stream[: steps * lanes].reshape(lanes, steps).T
    after = stream[1 : steps * lanes + 1].reshape(lanes, steps).T
    weights = {k: x.copy() for k, x in weights.items()}
    mean, power = ({k: np.zeros_like(x) for k, x in weights.items()} for _ in range(2))
    state = np.zeros((lanes, STATE), np.float32)
    for turn, first in enumerate(range(0, steps, WINDOW), 1):
        word, target = before[first : first + WINDOW], after[first : first + WINDOW]
        past, seen = [], []
        for row in word:
            state = state * (row != 0)[:, None]
            past.append(state)
            state, *parts = step(weights, row, state)
            seen.append((state, *parts))
        _, back, grads = outputs(weights, np.concatenate([x[0] for x in seen]), target.ravel(), True)
        back = back.reshape(len(word), lanes, STATE)
        slopes = np.zeros((len(word), lanes, 3 * STATE), np.float32)
        carry = np.zeros_like(weights["carry"])
        onward = np.zeros_like(state)
        for t in range(len(word) - 1, -1, -1):
            _, reset, keep, new, carried = seen[t]
            down = back[t] + onward
            inner = down * (1 - keep) * (1 - new * new)
            slopes[t] = np.concatenate([inner * carried * reset * (1 - reset), down * (past[t] - new) * keep * (1 - keep), inner], 1)
            through = slopes[t].copy()
            through[:, 2 * STATE :] *= reset
            carry += past[t].T @ through
            onward = (down * keep + through @ weights["carry"].T) * (word[t] != 0)[:, None]
        flat, order = slopes.reshape(-1, 3 * STATE), np.argsort(word.ravel(), kind="stable")
        used, starts = np.unique(word.ravel()[order], return_index=True)
        given = np.zeros_like(weights["inputs"])
        given[used] = np.add.reduceat(flat[order], starts)
        for k, slope in (grads | {"inputs": given, "carry": carry}).items():
            slope = slope / target.size
            mean[k] += 0.1 * (slope - mean[k])
            power[k] += 0.01 * (slope * slope - power[k])
            weights[k] += rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(power[k] / (1 - 0.99**turn)) + 1e-6)
    return weights


def log_likelihoods(weights: Weights, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log-probability of each word of whole texts. Each lane reads one text after another, the state reset between."""
    sizes = np.diff(offsets)
    lanes = [(0, k) for k in range(min(512, len(sizes)))]
    dealt: list[list[int]] = [[] for _ in lanes]
    for i in np.argsort(-sizes, kind="stable"):
        load, k = heapq.heappop(lanes)
        dealt[k].append(i)
        heapq.heappush(lanes, (load + int(sizes[i]), k))
    places = sorted((np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in own]) for own in dealt), key=len, reverse=True)
    lengths = np.array([len(x) for x in places])
    before = np.concatenate([[0], stream[:-1]])
    out = np.zeros(len(stream))
    state = np.zeros((len(places), STATE), np.float32)
    for first in range(0, lengths[0] if len(lengths) else 0, 64):
        places = places[: int((lengths > first).sum())]
        states, at = [], []
        for t in range(first, min(first + 64, lengths[0])):
            n = int((lengths > t).sum())
            if t == first:
                block = np.full((len(places), 64), -1)
                for k, x in enumerate(places):
                    block[k, : len(x[first : first + 64])] = x[first : first + 64]
            here = block[:n, t - first]
            word = before[here]
            state = step(weights, word, state[:n] * (word != 0)[:, None])[0]
            states.append(state)
            at.append(here)
        here = np.concatenate(at)
        out[here] = outputs(weights, np.concatenate(states), stream[here], False)[0]
    return out


def look_up(vocabulary: Vocabulary, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The network's symbol for each word, and its count, or -1 for one that is not common."""
    at = np.minimum(np.searchsorted(vocabulary.keys, keys), len(vocabulary.keys) - 1)
    known = vocabulary.keys[at] == keys
    symbol = np.where(known, vocabulary.frequent[at], -1)
    return np.where(symbol >= 0, symbol, FREQUENT + (keys & (ENDINGS - 1))), np.where(known, vocabulary.counts[at], -1)


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """From all words (word, n): totals, and the common words."""
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    tokens, types = int(total["n"] or 0), int(total["v"])
    common = counts.where((F.col("n") >= tokens * LOOKUP_SHARE) | (F.col("word") == int(END))).toPandas().sort_values("word")
    keys, n = common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    if not len(keys):
        keys, n = np.array([END]), np.array([0])
    rank = np.lexsort((keys, -n, keys != END))[:FREQUENT]
    frequent = np.full(len(keys), -1)
    frequent[rank] = np.arange(len(rank))
    sums = np.zeros((2, ENDINGS))
    for row in counts.groupBy(F.col("word").bitwiseAND(ENDINGS - 1).alias("k")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sums[:, row["k"]] = row["n"], row["v"]
    np.subtract.at(sums[0], keys[rank] & (ENDINGS - 1), n[rank])
    np.subtract.at(sums[1], keys[rank] & (ENDINGS - 1), 1)
    return Vocabulary(keys, n, frequent, tokens, types, np.log(sums[0] + 0.5 * (sums[1] + 1)))


def fit_network(docs: DataFrame, vocabulary: Vocabulary) -> Weights:
    """Train on every text of ``docs``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(start: Weights | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, size = start or first_weights(), 0
            for batch in batches:
                stream = np.concatenate([np.array([0]), *(look_up(known.value, keys)[0] for keys, _ in word_keys(batch["text"]))])
                for _ in range(1 if start else 4):
                    weights = train(weights, stream, 0.004 if start else 0.02)
                size += len(stream)
            if size:
                flat = np.concatenate([weights[k].ravel() for k in SHAPES]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * size), pa.array(np.full(len(flat), float(size)))], ["i", "x", "size"])

        return run

    def averaged(rows: DataFrame) -> Weights | None:
        flat = rows.groupBy("i").agg((F.sum("x") / F.sum("size")).alias("x")).toPandas().sort_values("i")["x"].to_numpy(np.float32)
        parts = np.split(flat, np.cumsum([np.prod(s) for s in SHAPES.values()])[:-1]) if len(flat) else None
        return parts and {k: x.reshape(s) for (k, s), x in zip(SHAPES.items(), parts, strict=True)}

    warm = averaged(docs.select("text").limit(WARM_UP).mapInArrow(learn(None), "i long, x double, size double"))
    return warm and averaged(docs.select("text").mapInArrow(learn(warm), "i long, x double, size double")) or first_weights()


def score_documents(docs: DataFrame, training: Column, *columns: str) -> DataFrame:
    """``columns`` of every row with its length, its log10 probability under the model and under plain word counts.

    The model learns from the rows where ``training`` is true. n_tokens counts words and one end;
    n_known, those seen in training; train_tokens, all in training. Null texts count as empty.
    """
    learned = docs.where(training).select("text")
    counts = saved(learned.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    vocabulary = fit_vocabulary(counts)
    weights = fit_network(learned, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))
    names = list(columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            keys, sizes = [], [[0]]
            for own, at in word_keys(batch["_text"]):
                keys.append(own)
                sizes.append(np.diff(at))
            stream, offsets = np.concatenate([np.zeros(0, np.int64), *keys]), np.cumsum(np.concatenate(sizes)).astype(np.int64)
            if len(offsets) < 2:
                continue
            symbol, n = look_up(known, stream)
            logs = log_likelihoods(model, symbol, offsets)
            rare, count_logs = symbol >= FREQUENT, np.where(n >= 0, np.log(np.maximum(n, 0) + 0.5), 0)
            logs += np.where(rare, count_logs - known.class_logs[np.maximum(symbol - FREQUENT, 0)], 0)
            sums = [np.add.reduceat(x, offsets[:-1]) for x in ((n > 0).astype(np.int64), count_logs, logs)]
            ends = np.concatenate([[0], np.cumsum(n < 0)])[offsets].astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(ends), pa.array(stream[n < 0]))
            added = [row + np.arange(len(offsets) - 1), np.diff(offsets), *sums]
            row += len(offsets) - 1
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), *map(pa.array, added), others], [*names, "_row", "n_tokens", "n_known", "base", "model", "_others"])

    added = StructType.fromDDL("_row long, n_tokens long, n_known long, base double, model double, _others array<long>")
    schema = StructType([*docs.select(*names).schema.fields, *added.fields])
    scored = saved(docs.select(*names, F.col("text").alias("_text")).mapInArrow(score, schema), "scored")

    others = scored.select("_row", F.explode("_others").alias("word")).join(counts, "word", "left")
    count_log = F.log(F.coalesce("n", F.lit(0)) + F.lit(0.5))
    others = others.groupBy("_row").agg(F.count("n").alias("_known"), F.sum(count_log).alias("_logs"))
    joined = scored.join(others, "_row", "left").withColumn("_logs", F.coalesce("_logs", F.lit(0.0)))
    ten, whole = float(np.log(10)), float(np.log(vocabulary.tokens + 0.5 * (vocabulary.types + 1)))
    return joined.select(
        *names,
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        ((F.col("base") + F.col("_logs") - F.col("n_tokens") * whole) / ten).alias("base_score"),
        ((F.col("model") + F.col("_logs")) / ten).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document. A fifth, by checksum of the id, is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score_documents(docs, ~held_out, "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
