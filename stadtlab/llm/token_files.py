"""Token ids of a corpus in binary files, compressed by Re-Pair grammars and readable at any place.

A task writes one file of shards for its range of documents. A shard holds whole documents of about
``SHARD_IDS`` ids. Frequent pairs of neighbouring symbols are replaced by a new symbol, round by
round, until hardly any pair is frequent. The shard keeps these rules with the number of ids that each
stands for, so any run of ids is decoded from the symbols that cover it and no others.

Layout of a shard, little-endian: a head of six unsigned 64-bit numbers (ids of the alphabet, rules,
symbols, documents, ids, bytes a symbol), then

- the alphabet: the distinct token ids, unsigned 32-bit; symbol i below their number stands for the i-th,
- the rules: left and right symbol of every further symbol, and the number of ids it stands for, 32-bit,
- the documents: doc_id (signed, the smallest number for null), first symbol and first id, 64-bit,
- the symbols, 16-bit where they fit, else 32-bit.

Files go to a folder that all tasks can reach. A task that is run again writes a new file, and only
files of finished tasks are listed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stadtlab.llm.tables import saved, shuffle_partitions
from stadtlab.llm.web_archive import open_folder
from stadtlab.llm.words import Text, texts
from stadtlab.session import scratch_path
from stadtlab.sources.tables import read_table

#: Ids after which a shard ends with its document.
SHARD_IDS = 1 << 20
#: Occurrences from which a pair gets a symbol of its own.
FREQUENT = 16
#: Rounds end with the first that shortens a shard by less than this share.
LEAST_GAIN = 0.01
#: Bits of the table that pairs are counted in.
TABLE_BITS = 20
#: Distinct words whose ids a task remembers.
KNOWN_WORDS = 1 << 20
NO_ID = -(1 << 63)
END_ID = 0
#: Bytes of text whose words are looked up together.
TEXT_BYTES = 8 << 20
VISIBLE, LETTER, SPACE, STOP = (np.array([f(b) for b in range(256)]) for f in (lambda b: 32 < b < 127, lambda b: b < 128 and chr(b).isalpha(), lambda b: b in b" \n", lambda b: b in b".,"))


class Shard(NamedTuple):
    """A compressed run of documents; ``doc_ids``, ``symbol_at`` and ``id_at`` have a row for each, the last two one more."""

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    doc_ids: np.ndarray
    symbol_at: np.ndarray
    id_at: np.ndarray


def compress(ids: np.ndarray, doc_ids: np.ndarray, id_at: np.ndarray) -> Shard:
    """Replace frequent pairs inside documents; document i has ids[id_at[i]:id_at[i + 1]]."""
    alphabet = np.flatnonzero(np.bincount(ids)) if len(ids) else np.zeros(0, np.int64)
    place = np.zeros(int(alphabet[-1]) + 1 if len(alphabet) else 0, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    symbols, at = place[ids], id_at.astype(np.int64)
    rules, lengths = [np.zeros((0, 2), np.int64)], np.ones(len(alphabet), np.int64)
    while len(symbols) > 1:
        left, right = symbols[:-1], symbols[1:]
        slot = ((left * 0x9E3779B1 + right * 0x85EBCA77) >> 12) & ((1 << TABLE_BITS) - 1)
        # Of overlapping pairs the more frequent one wins; odd and even places differ, so runs of one symbol halve.
        rank = (np.bincount(slot, minlength=1 << TABLE_BITS) << (TABLE_BITS + 1))[slot] + (slot << 1)
        rank[::2] += 1
        inner = at[1:-1]
        rank[inner[(inner > 0) & (inner < len(symbols))] - 1] = 0
        wins = rank >= FREQUENT << (TABLE_BITS + 1)
        wins[1:] &= rank[1:] > rank[:-1]
        wins[:-1] &= rank[:-1] > rank[1:]
        found = np.flatnonzero(wins)
        pairs, which, counts = np.unique(left[found] << 32 | right[found], return_inverse=True, return_counts=True)
        often = counts >= FREQUENT
        if not often.any():
            break
        new = np.cumsum(often) - 1 + len(lengths)
        chosen = often[which]
        found, pairs = found[chosen], pairs[often]
        symbols[found] = new[which[chosen]]
        symbols = np.delete(symbols, found + 1)
        at = at - np.searchsorted(found, at)
        rule = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1)
        rules.append(rule)
        lengths = np.concatenate([lengths, lengths[rule].sum(1)])
        if len(found) < LEAST_GAIN * len(symbols):
            break
    return Shard(alphabet, np.concatenate(rules), lengths[len(alphabet) :], symbols, doc_ids, at, id_at)


def pack(shard: Shard) -> bytes:
    width = 2 if len(shard.alphabet) + len(shard.rules) <= 1 << 16 else 4
    head = [len(shard.alphabet), len(shard.rules), len(shard.symbols), len(shard.doc_ids), shard.id_at[-1], width]
    parts = [(head, "<u8"), (shard.alphabet, "<u4"), (shard.rules, "<u4"), (shard.lengths, "<u4"), (shard.doc_ids, "<i8"), (shard.symbol_at, "<u8"), (shard.id_at, "<u8"), (shard.symbols, f"<u{width}")]
    return b"".join(np.asarray(x).astype(kind).tobytes() for x, kind in parts)


def unpack(data: bytes) -> Shard:
    alphabet, rules, symbols, docs, _, width = (int(x) for x in np.frombuffer(data, "<u8", 6))
    at, parts = 48, []
    for count, kind in ((alphabet, "<u4"), (2 * rules, "<u4"), (rules, "<u4"), (docs, "<i8"), (docs + 1, "<u8"), (docs + 1, "<u8"), (symbols, f"<u{width}")):
        parts.append(np.frombuffer(data, kind, count, at).astype(np.int64))
        at += parts[-1].size * int(kind[2:])
    return Shard(parts[0], parts[1].reshape(-1, 2), parts[2], parts[6], *parts[3:6])


def decode(shard: Shard, first: int, end: int) -> np.ndarray:
    """The ids from ``first`` up to ``end`` of a shard, expanding only symbols that cover them."""
    base = len(shard.alphabet)
    lengths = np.concatenate([np.ones(base, np.int64), shard.lengths])
    # Whole documents around the wanted ids, then the covering symbols among theirs.
    low = max(0, int(np.searchsorted(shard.id_at, first, "right")) - 1)
    high = int(np.searchsorted(shard.id_at, end))
    symbols = shard.symbols[shard.symbol_at[low] : shard.symbol_at[high]]
    ends = np.cumsum(lengths[symbols]) + shard.id_at[low]
    cover = slice(int(np.searchsorted(ends, first, "right")), int(np.searchsorted(ends, end)) + 1)
    symbols, places = symbols[cover], (ends - lengths[symbols])[cover]
    if not len(symbols):
        return np.zeros(0, np.int64)
    start = places[0]
    out = np.zeros(int(ends[cover][-1] - start), np.int64)
    places = places - start
    while len(symbols):
        plain = symbols < base
        out[places[plain]] = shard.alphabet[symbols[plain]]
        symbols, places = symbols[~plain], places[~plain]
        pairs = shard.rules[symbols - base]
        symbols, places = pairs.T.ravel(), np.concatenate([places, places + lengths[pairs[:, 0]]])
    return out[first - start : end - start]


def pieces(text: Text) -> tuple[pa.StringArray, np.ndarray]:
    """Words with the white space before them, and where each document's begin and end.

    Texts are cut where no token of a byte-level tokenizer reaches across: between a visible ASCII
    character and a space or line end, and between an ASCII letter and a full stop or comma.
    """
    before, after = text.data[:-1], text.data[1:]
    cut = np.zeros(len(text.data) + 1, bool)
    cut[1:-1] = VISIBLE[before] & SPACE[after] | LETTER[before] & STOP[after]
    cut[text.offsets] = True
    at = np.flatnonzero(cut).astype(np.int32)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(text.data)), np.searchsorted(at, text.offsets)


@cache
def encoder(path: str) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function that gives the ids of each text, without special tokens around them.

    With a byte-level tokenizer each distinct word is encoded once and remembered, also by later tasks.
    """
    from tokenizers import Tokenizer

    # Spark's tasks already keep all cores busy.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    # Added tokens may hold any characters, so texts with one are encoded whole.
    marks = [x.content.encode() for x in tokenizer.get_added_tokens_decoder().values()]
    by_word = tokenizer.normalizer is None and "ByteLevel(add_prefix_space=False" in repr(tokenizer.pre_tokenizer)
    known: dict[str, bytes] = {}

    def encode_whole(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(column: pa.Array) -> Iterator[np.ndarray]:
        for text in texts(column, TEXT_BYTES):
            data = text.data.tobytes()
            if not by_word or any(mark in data for mark in marks):
                whole = encode_whole([data[a:b].decode() for a, b in zip(text.offsets[:-1], text.offsets[1:], strict=True)])
                yield from (np.frombuffer(x, np.uint32) for x in whole)
                continue
            words, ends = pieces(text)
            words = words.dictionary_encode()
            if len(known) > KNOWN_WORDS:
                known.clear()
            distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            new = [x for x in distinct if x not in known]
            known.update(zip(new, encode_whole(new), strict=True))
            parts = [known[x] for x in distinct]
            sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            which = words.indices.to_numpy()
            counts = sizes[which]
            before = np.append(0, np.cumsum(counts))
            places = np.repeat((np.cumsum(sizes) - sizes)[which] - before[:-1], counts) + np.arange(before[-1])
            ids, ends = np.frombuffer(b"".join(parts), np.uint32)[places], before[ends]
            yield from (ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))

    return encode


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id integer, text) into files below ``folder``, in ascending order of doc_id.

    Every document ends with ``end_id``; a null text is empty. Null ids come last, and rows that
    share an id are ordered by text. Returns one row per shard: file, start and size in bytes,
    first_id (ids of all documents before it) and n_ids. ``tokenizer`` is a file that all tasks can read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        files, path = open_folder(folder)
        files.create_dir(path)
        name, at, rows, ids, names, held = f"{uuid.uuid4().hex}.ids", 0, [], [], [], 0
        end = np.array([end_id], np.uint32)
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:

            def flush() -> int:
                id_at = np.cumsum([0, *map(len, ids)])
                data = pack(compress(np.concatenate(ids), np.array(names), id_at))
                out.write(data)
                rows.append((TaskContext.get().partitionId(), name, at, len(data), int(id_at[-1])))
                return at + len(data)

            for batch in batches:
                for doc_id, own in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                    names.append(NO_ID if doc_id is None else doc_id)
                    ids.append(np.concatenate([own, end]))
                    held += len(ids[-1])
                    if held >= SHARD_IDS:
                        at = flush()
                        ids, names, held = [], [], 0
            if ids:
                at = flush()
        kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], kind) for k, kind in enumerate(kinds)], ["part", "file", "start", "size", "n_ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    ordered = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(order[0], "text")
    shards = saved(ordered.mapInArrow(write, "part int, file string, start long, size long, n_ids long"), "token-shards")
    # One row for each task that wrote.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("before") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))
    return shards.join(parts, "part").select("file", "start", "size", first.alias("first_id"), "n_ids")


def read_tokens(shards: DataFrame, folder: str) -> DataFrame:
    """Every document of ``shards``: doc_id, start (ids of all documents before it), n_tokens and its ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{path}/{row['file']}") as source:
                    shard = unpack(source.read_at(row["size"], row["start"]))
                data = decode(shard, 0, int(shard.id_at[-1])).astype("<u4").tobytes()
                at = shard.id_at
                columns = [
                    pa.array(shard.doc_ids, pa.int64(), mask=shard.doc_ids == NO_ID),
                    pa.array(at[:-1] + row["first_id"]),
                    pa.array(np.diff(at)),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    # The rows are small but stand for much data, so the number of tasks is given.
    dealt = shards.repartition(shuffle_partitions(shards.sparkSession), "file", "start")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold.

    ``tokenizer`` is by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    folder = scratch_path(spark, "tokens")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = write_tokens(read_table(spark, data_dir, "documents"), folder, path)
    return read_tokens(shards, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
