"""Web archives (WARC) with a two-level capture index.

Pages are written as gzipped WARC records, one file per task. The index sorts all captures by
reversed-host URL key and packs them into compressed blocks; a sparse directory keeps each block's
first key and place. To find a URL, its key is searched among the index shards, then by bisection
in the shard's directory, then in one block. Only the blocks and records found are read, by range.

Files go to a folder that all tasks can reach. A task that is run again writes a new file, and only
files of finished tasks are listed.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.llm.tables import saved, shuffle_partitions
from stadtlab.session import scratch_path
from stadtlab.sources.tables import read_table

#: Payloads under this many bytes are always stored in full.
LEAST_REVISIT = 100
BLOCK_LINES = 1000
#: Records of one archive file are read by one task for each so many bytes.
READ_BYTES = 64 << 20
DATE = "2024-12-31T00:00:00Z"


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a folder URI; ``file:/x`` is read as ``file:///x``."""
    return FileSystem.from_uri(re.sub(r"^([a-z][a-z0-9+.-]*):/(?!/)", r"\1:///", uri) if ":" in uri else f"file://{uri}")


def url_key(url: str | None) -> str:
    """Sort key of a URL with its host's labels reversed: http://www.a.org/x is org,a,www)/x. Null is -."""
    if url is None:
        return "-"
    _, found, rest = url.partition("://")
    host, slash, path = (rest if found else url).partition("/")
    return quote(f"{','.join(reversed(host.lower().split('.')))}){slash}{path}", safe="!#$%&'()*+,/:;=?@[]~")


def warc_record(row: dict) -> bytes:
    """One record with its HTTP response. A revisit has the header only; Content-Length there tells the full size."""
    payload = (row["payload"] or "").encode()
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Date: {DATE}"]
    head += [f"WARC-Target-URI: {quote(row['url'] or '', safe=':/?#[]@!$&()*+,;=%~') or 'about:blank'}", f"WARC-Payload-Digest: sha256:{row['digest']}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> dict:
    """The record's header fields by lower-case name, its payload, and the payload's full size."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    record = {k.lower(): v for k, v in fields.items()}
    http, _, payload = rest[: int(record["content-length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return record | {"payload": payload, "size": size}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id integer, url, html) below ``folder`` and return their captures.

    Of pages with equal payloads of at least 100 bytes, the smallest page_id has the response and
    the others revisit it. Null html is an empty payload; null urls are kept under the key ``-``.
    """
    payload = F.coalesce("html", F.lit(""))
    read = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    long = read.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    read = read.join(saved(long.where("n > 1").select("digest", "first"), "payloads"), "digest", "left")
    read = read.withColumn("refers_to", F.when((F.col("page_id") != F.col("first")) | F.col("page_id").isNull(), F.col("first"))).drop("first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for row in batch.to_pylist():
                    data = warc_record(row)
                    out.write(data)
                    found.append({"key": url_key(row["url"]), "page_id": row["page_id"], "file": name, "start": at, "size": len(data)})
                    at += len(data)
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())]))

    return saved(read.mapInArrow(write, "key string, page_id long, file string, start long, size long"), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures into index shards below ``folder``; one row per shard with its key range.

    A shard is a file of gzipped blocks of JSON lines; its directory lies beside it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path)
        name, at, lines, directory, last = f"{uuid.uuid4().hex}.index", 0, [], [], ""
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:

            def flush() -> int:
                data = zlib.compress("\n".join(json.dumps(x) for x in lines).encode(), 6)
                out.write(data)
                directory.append([lines[0][0], at, len(data)])
                return at + len(data)

            for batch in batches:
                for row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    lines.append(row)
                    last = row[0]
                    if len(lines) == BLOCK_LINES:
                        at, lines = flush(), []
            if lines:
                at, lines = flush(), []
        if directory:
            with files.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pydict({"shard": [name], "first": [directory[0][0]], "last": [last]})

    rows = captures.select("key", "file", "start", "size", "page_id")
    ordered = rows.repartitionByRange(shuffle_partitions(captures.sparkSession), "key", "page_id", "file", "start").sortWithinPartitions("key", "page_id")
    return saved(ordered.mapInArrow(write, "shard string, first string, last string"), "shards")


def find_captures(urls: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """(key, file, start, size) of all captures of the distinct ``urls`` (url)."""
    # One row for each task that wrote the index.
    ranges = sorted((x["first"], x["last"], x["shard"]) for x in shards.collect())
    firsts, lasts = [x[0] for x in ranges], [x[1] for x in ranges]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, ranges[i][2]) for key in map(url_key, batch["url"].to_pylist()) for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], ["key", "shard"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        shard, directory, block, lines, keys, source = None, [], -1, [], [], None
        for batch in batches:
            found = []
            for key, name in zip(batch["key"].to_pylist(), batch["shard"].to_pylist(), strict=True):
                if name != shard:
                    shard, block = name, -1
                    directory = json.loads(files.open_input_stream(f"{path}/{name}.directory", compression=None).read())
                    heads = [x[0] for x in directory]
                    source = files.open_input_file(f"{path}/{name}")
                for i in range(max(0, bisect_left(heads, key) - 1), bisect_right(heads, key)):
                    if i != block:
                        block = i
                        lines = [json.loads(x) for x in zlib.decompress(source.read_at(directory[i][2], directory[i][1])).split(b"\n")]
                        keys = [x[0] for x in lines]
                    found += lines[bisect_left(keys, key) : bisect_right(keys, key)]
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "file", "start", "size"])

    asked = urls.select("url").distinct().mapInArrow(deal, "key string, shard string").distinct()
    return asked.repartition("shard", F.pmod(F.xxhash64(F.substring("key", 1, 24)), F.lit(8))).sortWithinPartitions("shard", "key").mapInArrow(look_up, "key string, file string, start long, size long")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``captures`` by range, in file order, and verify the digests of full payloads."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        name, source = None, None
        page = re.compile(r"<urn:page:(-?\d+)>")
        for batch in batches:
            rows = []
            for file, start, size in zip(*(batch[x].to_pylist() for x in ("file", "start", "size")), strict=True):
                if file != name:
                    name, source = file, files.open_input_file(f"{path}/{file}")
                record = parse_record(source.read_at(size, start))
                digest = record["warc-payload-digest"].removeprefix("sha256:")
                if record["warc-type"] == "response" and hashlib.sha256(record["payload"]).hexdigest() != digest:
                    raise ValueError(f"damaged record in {file} at {start}")
                ids = [page.fullmatch(record.get(x, "")) for x in ("warc-record-id", "warc-refers-to")]
                rows.append((ids[0] and int(ids[0][1]), record["warc-target-uri"], record["size"], digest, record["warc-type"], ids[1] and int(ids[1][1]), record["payload"] if record["warc-type"] == "response" else None))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            columns = [pa.array([x[k] for x in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    ordered = captures.repartition("file", F.floor(F.col("start") / READ_BYTES)).sortWithinPartitions("file", "start")
    return ordered.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look every URL up in the capture index, and read the records back."""
    folder = scratch_path(spark, "archive")
    pages = read_table(spark, data_dir, "pages").withColumn("page_id", F.col("page_id").cast("long"))
    shards = write_index(write_archives(pages, folder), folder)
    records = read_records(find_captures(pages, shards, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
