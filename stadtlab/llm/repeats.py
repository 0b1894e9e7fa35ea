"""Passages that repeat across documents: every 50-byte string that also starts in an earlier document.

The texts are parsed into phrases without marking where documents agree. A phrase is a run of
50-byte strings that share a trigger: the 20 bytes with the smallest rolling hash among those in
the string. As the trigger depends on the string alone, equal strings lie in phrases with equal
triggers, wherever they are.

1. A scan sends each phrase's trigger and content hash to the task that owns the trigger. Phrases
   that an earlier document has whole are repeats. They form the bulk in repetitive text. The hash
   decides alone, so all its 64 bits are sent: 32 would agree by chance for common triggers.
2. Phrases whose trigger recurs with other content may repeat in part. Only their bytes are
   fetched. Their suffixes are sorted by their first 50 bytes, and equal ones compared by document.
   Where very many phrases share a trigger, their 50-byte strings are dealt out one by one.
3. The repeated strings are cut out of each text.

The texts themselves stay where the first scan wrote them; marks are sent back to that place.

"Earlier" means a smaller doc_id. Null ids come last. Rows that share an id do not cut each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stadtlab.llm.tables import in_place, saved, shuffle_partitions
from stadtlab.llm.words import Text, mixed, powers, rolling, texts
from stadtlab.sources.tables import read_table

LENGTH = 50
TRIGGER = 20
LAST = (1 << 63) - 1
#: Phrases that a task gathers before it sends them on.
PACK = 400_000
#: Phrases round one trigger from which their strings are dealt out one by one.
MANY = 1000
#: A phrase or string: document, version of its text, first byte, end, and the key to fetch it for or 0 to cut it.
MARK = np.dtype([("place", "<i8"), ("version", "<u4"), ("first", "<u4"), ("end", "<u4"), ("key", "<i8")])
SENT = "home long, marks binary"
FETCHED = pa.schema([("key", pa.int64()), ("home", pa.int64()), ("place", pa.int64()), ("version", pa.int64()), ("start", pa.int64()), ("phrase", pa.binary())])


def string_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``length`` bytes, and the rolling sums."""
    sums = rolling(data)
    n = max(0, len(data) - length + 1)
    return mixed((sums[length : length + n] - sums[:n]) * powers(len(data))[1][:n]), sums


def versions(text: Text, sums: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each whole text, to tell rows apart that share an id."""
    at = text.offsets
    return (mixed((sums[at[1:]] - sums[at[:-1]]) * powers(len(text.data))[1][at[:-1]]) >> np.uint64(32)).astype(np.int64)


def phrases(text: Text) -> tuple[np.ndarray, ...]:
    """(document, first and last start of its 50-byte strings, trigger hash, content hash) of each phrase, and the versions."""
    grams, sums = string_hashes(text.data, TRIGGER)
    n = len(text.data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), versions(text, sums)
    low = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, LENGTH - TRIGGER + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: n], low[span - width : span - width + n])
    trigger = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.ones(n, bool)
    for end in text.offsets[1:-1]:
        valid[max(0, end - LENGTH + 1) : end] = False
    change = np.concatenate([[True], trigger[1:] != trigger[:-1]])
    first = np.flatnonzero(valid & (change | np.concatenate([[True], ~valid[:-1]])))
    last = np.flatnonzero(valid & np.concatenate([change[1:] | ~valid[1:], [True]]))
    content = mixed((sums[last + LENGTH] - sums[first]) * powers(len(text.data))[1][first])
    doc = np.searchsorted(text.offsets, first, "right") - 1
    return doc, first - text.offsets[doc], last - text.offsets[doc], mixed(grams[trigger[first]]), content, versions(text, sums)


def by_byte(x: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on; the many zeros of small numbers then compress well."""
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack(parts: int):
    """Send phrases on in one binary block for each pair of a home and a task that owns triggers."""

    def blocks(home: int, found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        owner = ((columns[4] >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(parts + 1))
        kinds = (np.int64, np.uint32, np.uint32, np.uint8, np.uint32, np.uint64)
        columns = [x[order].astype(kind) for x, kind in zip(columns, kinds, strict=True)]
        used = np.flatnonzero(np.diff(ends))
        new = np.concatenate([[True], (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])]) if len(order) else np.zeros(0, bool)
        new[ends[used]] = True
        rows = []
        for k, x in enumerate(columns):
            rows.append([by_byte(x[a:b][new[a:b]]) if k < 2 else by_byte(x[a:b]) for a, b in zip(ends[used], ends[used + 1], strict=True)])
        rows.append([by_byte(np.diff(np.append(np.flatnonzero(new[a:b]), b - a)).astype(np.uint32)) for a, b in zip(ends[used], ends[used + 1], strict=True)])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([home] * len(used), pa.int64()), *(pa.array(x, pa.binary()) for x in rows)], ["owner", "home", *"abcdefg"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, last = [], 0, None
        for batch in batches:
            homes = np.asarray(batch["home"])
            edges = np.flatnonzero(np.diff(homes)) + 1
            for at, end in zip([0, *edges], [*edges, len(batch)], strict=True):
                if held and homes[at] != last:
                    yield from blocks(last, found)
                    found, held = [], 0
                last, lot = int(homes[at]), batch.slice(at, end - at)
                place = np.asarray(lot["place"])
                for text in texts(lot["text"], 1 << 18):
                    doc, first, last_start, trigger, content, version = phrases(text)
                    narrow = (x.astype(kind) for x, kind in ((version[doc], np.uint32), (first, np.uint32), (last_start - first, np.uint8)))
                    found.append((place[text.first + doc], *narrow, trigger, content))
                    held += len(doc)
                    if held >= PACK:
                        yield from blocks(last, found)
                        found, held = [], 0
        if held:
            yield from blocks(last, found)

    return scan


def sent_home(home: np.ndarray, place: np.ndarray, version: np.ndarray, first: np.ndarray, end: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
    """One row of marks for each home."""
    order = np.argsort(home, kind="stable")
    marks = np.empty(len(order), MARK)
    for name, x in zip(MARK.names, (place, version, first, end, key), strict=True):
        marks[name] = x[order]
    homes, starts = np.unique(home[order], return_index=True)
    blocks = [marks[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(marks)], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(homes, pa.int64()), pa.array(blocks, pa.binary())], ["home", "marks"])


def marks_by_text(texts_here: pa.Table, sent: pa.Table, cut: bool) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
    """(row, bytes, version, marks in order) of each text of a home: what to cut or what to fetch."""
    marks = np.concatenate([np.frombuffer(x.as_buffer(), MARK) for x in sent["marks"]] or [np.empty(0, MARK)])
    marks = marks[(marks["key"] == 0) == cut]
    marks = marks[np.lexsort((marks["first"], marks["place"]))]
    places = texts_here["_place"].to_numpy()
    low, high = (np.searchsorted(marks["place"], places, side) for side in ("left", "right"))
    for text in texts(texts_here["text"]):
        end = text.first + len(text.offsets) - 1
        version = versions(text, rolling(text.data)) if (low[text.first : end] < high[text.first : end]).any() else np.zeros(end - text.first, np.int64)
        for i, row in enumerate(range(text.first, end)):
            own = marks[low[row] : high[row]]
            yield row, text.data[text.offsets[i] : text.offsets[i + 1]], int(version[i]), own[own["version"] == version[i]]


def compare_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark phrases that an earlier document has whole, and those that may repeat in part."""
    parts: list[list[np.ndarray]] = []
    for batch in batches:
        for owner, home, docs, version, first, run, trigger, content, counts in zip(*(batch[i].to_pylist() for i in range(9)), strict=True):
            n = from_bytes(counts, np.uint32)
            key = (np.uint64(owner) << np.uint64(32)) | from_bytes(trigger, np.uint32).astype(np.uint64)
            documents = [np.repeat(from_bytes(docs, np.int64), n), np.repeat(from_bytes(version, np.uint32), n)]
            parts.append([np.full(len(key), home, np.int64), *documents, from_bytes(first, np.uint32), from_bytes(run, np.uint8), key, from_bytes(content, np.uint64)])
    if not parts:
        return
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
    del parts
    # Only triggers that occur more than once can matter.
    _, back, counts = np.unique(columns[5], return_inverse=True, return_counts=True)
    columns = [x[counts[back] > 1] for x in columns]
    if not len(columns[0]):
        return
    order = np.lexsort((columns[1], columns[6], columns[5]))
    home, place, version, first, run, key, content = (x[order] for x in columns)
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_phrase = new_key | np.concatenate([[True], content[1:] != content[:-1]])
    group = np.cumsum(new_key) - 1
    earliest = place[np.flatnonzero(new_phrase)][np.cumsum(new_phrase) - 1]
    starts = np.flatnonzero(new_key)
    contents = np.add.reduceat(new_phrase.astype(np.int64), starts)
    several = (np.minimum.reduceat(place, starts) < np.maximum.reduceat(place, starts)) & (contents > 1)
    cuts = place > earliest
    keep = cuts | several[group]
    # Odd keys are those of triggers with many phrases; no key is 0.
    asks = np.where(cuts, 0, ((key.view(np.int64) + 1) << 1) | (contents > MANY)[group])
    yield sent_home(*(x[keep] for x in (home, place, version, first, first.astype(np.int64) + run + LENGTH, asks)))


def fetch(texts_here: pa.Table, sent: pa.Table) -> pa.Table:
    """The bytes of the phrases that may repeat in part, from the texts of one home."""
    home, places = texts_here["_home"][0].as_py(), texts_here["_place"].to_numpy()
    heads, sizes, data = [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
    for row, own, version, marks in marks_by_text(texts_here, sent, False):
        single = (marks["key"] & 1) == 1
        whole = marks[~single]
        start, key = whole["first"].astype(np.int64), whole["key"]
        size = whole["end"] - start
        data += [own[a : a + n] for a, n in zip(start.tolist(), size.tolist(), strict=True)]
        if single.any():
            counts = marks["end"][single].astype(np.int64) - marks["first"][single] - LENGTH + 1
            shift = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            strings = np.repeat(marks["first"][single].astype(np.int64), counts) + shift
            data.append(np.lib.stride_tricks.sliding_window_view(own, LENGTH)[strings].ravel())
            start, key = np.append(start, strings), np.append(key, string_hashes(own, LENGTH)[0].view(np.int64)[strings])
            size = np.append(size, np.full(len(strings), LENGTH))
        if len(start):
            heads.append(np.column_stack([key, np.full(len(start), places[row]), np.full(len(start), version), start]))
            sizes.append(size)
    key, place, version, start = (pa.array(x) for x in np.concatenate(heads).T.copy())
    ends = np.cumsum(np.concatenate([[0], *sizes]))
    phrases_here = pa.Array.from_buffers(pa.large_binary(), len(key), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(data))])
    return pa.table([key, pa.array(np.full(len(key), home, np.int64)), place, version, start, phrases_here.cast(pa.binary())], schema=FETCHED)


def compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of the fetched phrases by their first 50 bytes and mark those of earlier documents."""
    found = []
    for batch in batches:
        heads = [np.asarray(batch[x]) for x in ("home", "place", "version", "start")]
        column = batch["phrase"].cast(pa.large_binary())
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2], np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        counts = np.diff(at) - LENGTH + 1
        row = np.repeat(np.arange(len(counts)), counts)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes, _ = string_hashes(data, LENGTH)
        found.append((hashes[at[row] + shift], *(x[row] for x in heads[:3]), heads[3][row] + shift))
    if not found:
        return
    columns = [np.concatenate(x) for x in zip(*found, strict=True)]
    order = np.lexsort((columns[2], columns[0]))
    hashes, home, place, version, start = (x[order] for x in columns)
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    cut = place > place[np.flatnonzero(new)][np.cumsum(new) - 1]
    home, place, version, start = (x[cut] for x in (home, place, version, start))
    order = np.lexsort((start, version, place))
    home, place, version, start = (x[order] for x in (home, place, version, start))
    if len(place):
        first = np.concatenate([[True], (place[1:] != place[:-1]) | (version[1:] != version[:-1]) | (start[1:] > start[:-1] + 1)])
        last = np.append(first[1:], True)
        yield sent_home(home[first], place[first], version[first], start[first], start[last] + LENGTH, np.zeros(first.sum(), np.int64))


def cut_out(columns: list[str], whole_characters: bool):
    """Remove the marked strings from the texts of one home."""

    def run(texts_here: pa.Table, sent: pa.Table) -> pa.Table:
        kept, removed, spans, sizes = [], [], [], []
        for _, own, _, marks in marks_by_text(texts_here, sent, True):
            steps = np.zeros(len(own) + 1, np.int64)
            np.add.at(steps, marks["first"], 1)
            np.add.at(steps, marks["end"], -1)
            gone = np.cumsum(steps[:-1]) > 0
            if whole_characters and gone.any():
                lead = np.flatnonzero((own & 0xC0) != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, lead), np.diff(np.append(lead, len(own))))
            kept.append(own[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
            sizes.append(len(own))
        added = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
        return pa.table([*(texts_here[x] for x in columns), *added, pa.array(kept, pa.binary())], [*columns, "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def cut_repeats(docs: DataFrame, *columns: str, whole_characters: bool = False) -> DataFrame:
    """``columns`` of every row of ``docs`` (doc_id integer, text), with n_bytes, n_removed, n_spans and kept.

    ``kept`` holds the text's UTF-8 bytes without the repeated strings. They may end inside a
    character; ``whole_characters`` removes such characters too. Null texts count as empty. Texts
    under 50 bytes stay whole.
    """
    parts = shuffle_partitions(docs.sparkSession)
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    needed = docs.select(*dict.fromkeys([*columns, "text"]), place.alias("_place"))
    kept = in_place(needed, "_home", "texts")
    slim = kept.select(F.col("_place").alias("place"), F.col("_home").alias("home"), "text")

    packed = slim.mapInArrow(pack(parts), "owner int, home long, " + ", ".join(f"{x} binary" for x in "abcdefg"))
    marks = saved(packed.repartitionById(parts, "owner").mapInArrow(compare_phrases, SENT), "phrases")

    here = kept.groupBy("_home")
    fetched = here.cogroup(marks.groupBy("home")).applyInArrow(fetch, from_arrow_schema(FETCHED))
    partial = saved(fetched.repartition("key").mapInArrow(compare_strings, SENT), "strings")

    added = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")
    schema = StructType([*docs.select(*columns).schema.fields, *added.fields])
    return here.cogroup(marks.union(partial).groupBy("home")).applyInArrow(cut_out(list(columns), whole_characters), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier ones have."""
    cut = cut_repeats(read_table(spark, data_dir, "documents"), "doc_id")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated passages; those of which nothing remains are dropped."""
    cut = cut_repeats(docs, *docs.columns, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text).select(*docs.columns)
