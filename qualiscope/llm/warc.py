"""Write web pages as WARC archives and read them back.

The same pages give the same files, byte by byte, however Spark splits the
work: pages are cut into shards at keys that depend on the pages alone, each
shard is written in key order, and nothing in a record depends on the run.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualiscope.llm.storage import stored

MANIFEST = "manifest.json"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Rows at most, by expectation, that the shards' borders are chosen from.
BORDER_SAMPLE = 50_000

FILES = "temporary string, name string, records long, bytes long, sha256 string"


def digest(payload: bytes) -> str:
    """SHA-1 as WARC headers state it: upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _name(key: str | None) -> str:
    return f"<urn:record:{quote(key or '', safe='')}>"


def page_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record: the page, or a reference to an earlier one with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(key),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127))).replace("%", "")),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": None if refers_to is None else _name(refers_to),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
    }
    return _record(headers, block)


class RollingFiles:
    """One shard's files under temporary names; a new one begins once the last has its size."""

    def __init__(self, folder: str, shard: int, roll_bytes: int, date: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.roll_bytes, self.date = shard, roll_bytes, date
        self.number, self.out = 0, None

    def write(self, record: bytes) -> Iterator[dict]:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"_temporary/{uuid.uuid4().hex}-{self.name}"
            self.store.create_dir(f"{self.root}/_temporary", recursive=True)
            self.out = self.store.open_output_stream(f"{self.root}/{self.temporary}", compression=None)
            self.records, self.bytes, self.sum = 0, 0, hashlib.sha256()
            about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": self.date, "WARC-Filename": self.name}
            self._add(_record(about | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._add(record)
        self.records += 1
        if self.bytes >= self.roll_bytes:
            yield from self.close()

    def _add(self, data: bytes) -> None:
        self.out.write(data)
        self.sum.update(data)
        self.bytes += len(data)

    def close(self) -> Iterator[dict]:
        if self.out is not None:
            self.out.close()
            self.out = None
            self.number += 1
            yield {"temporary": self.temporary, "name": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.sum.hexdigest()}


def _shard_of(key: Column, borders: list, low: int = 0, high: int | None = None) -> Column:
    """How many of the sorted borders a key has reached, as nested comparisons."""
    high = len(borders) if high is None else high
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(key >= F.lit(borders[middle]), _shard_of(key, borders, middle + 1, high)).otherwise(_shard_of(key, borders, low, middle))


def _borders(sizes: DataFrame, shard_bytes: int) -> list:
    """Keys that cut the pages into shards of about equal size, chosen by the pages alone."""
    total, rows = sizes.agg(F.sum("size"), F.count(F.lit(1))).first()
    shards = int((total or 0) // shard_bytes) + 1
    every = rows // BORDER_SAMPLE + 1
    some = sizes.filter(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).filter("key is not null")
    some = some.select("key", "size").orderBy("key", "size").limit(4 * BORDER_SAMPLE).collect()
    step, reached, borders = sum(r["size"] for r in some) / shards, 0, []
    for row in some:
        if reached >= step * (len(borders) + 1) and (not borders or row["key"] > borders[-1]):
            borders.append(row["key"])
        reached += row["size"]
    return borders


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 0,
    shard_bytes: int = 1 << 25,
    roll_bytes: int = 1 << 23,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page into WARC files under ``folder``, which must be new and shared.

    Among pages with equal payloads of ``revisit_bytes`` or more, the one with
    the largest key is stored; the others become revisit records that refer to
    it.  Rows that repeat both its key and payload are stored again.  A null
    payload is empty, a null key sorts first, and a null URL is left out.

    Pages are sorted by key in shards of about ``shard_bytes`` of payload, and
    a shard's file ends once it has ``roll_bytes`` compressed.  Tasks write
    under temporary names.  Only files of tasks that succeeded are renamed, and
    the manifest that lists them comes last: without it, the folder holds no
    finished archive.
    """
    payload = F.encode(F.coalesce(F.col(payload_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key_col).alias("key"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sum", F.sha1("payload"))
    sizes = stored(rows.select("key", "sum", F.octet_length("payload").cast("long").alias("size")), "archive-sizes")
    shared = sizes.filter(F.col("size") >= revisit_bytes).groupBy("sum").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    repeats = sizes.join(shared.filter("n > 1"), "sum").filter("not key <=> refers_to").select("key", "sum", "refers_to").distinct()

    # References travel like pages and sort right before the page they are for,
    # so the payloads are shuffled once and never joined.
    borders = _borders(sizes, shard_bytes)
    notes = repeats.select("key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "sum", "refers_to")
    both = notes.union(rows.withColumn("refers_to", F.lit(None).cast(notes.schema["refers_to"].dataType)))
    both = both.withColumn("shard", F.coalesce(_shard_of(F.col("key"), borders), F.lit(0)))
    placed = both.repartitionById(len(borders) + 1, "shard").sortWithinPartitions("shard", "key", "sum", F.col("payload").isNotNull(), "url")
    placed = placed.select("shard", F.col("key").cast("string"), "url", "payload", "sum", F.col("refers_to").cast("string"))

    def write(batches):
        files, note, done = None, None, []
        for batch in batches:
            for shard, key, url, payload, total, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if files is None or files.shard != shard:
                    done += files.close() if files else []
                    files = RollingFiles(folder, shard, roll_bytes, date)
                if payload is None:
                    note = key, total, refers_to
                    continue
                known = note[2] if note and note[:2] == (key, total) else None
                done += files.write(page_record(key, url, payload, known, date))
        done += files.close() if files else []
        if done:
            yield pa.RecordBatch.from_pylist(done)

    files = sorted(placed.mapInArrow(write, FILES).collect(), key=lambda f: f["name"])
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    for file in files:
        store.move(f"{root}/{file['temporary']}", f"{root}/{file['name']}")
    listed = [{k: f[k] for k in ("name", "records", "bytes", "sha256")} for f in files]
    with store.open_output_stream(f"{root}/_{MANIFEST}") as out:
        out.write("".join(json.dumps(f) + "\n" for f in listed).encode())
    store.move(f"{root}/_{MANIFEST}", f"{root}/{MANIFEST}")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a decompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))


def _page(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    full = headers["WARC-Type"] == "response"
    if full and (len(payload) != size or digest(payload) != stated):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    key, refers_to = (unquote(headers[n][12:-1]) if n in headers else None for n in ("WARC-Record-ID", "WARC-Refers-To"))
    url = headers.get("WARC-Target-URI")
    return {
        "key": key or None,
        "url": None if url is None else unquote(url),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": stated,
        "payload": payload if full else None,
    }


def read_archives(spark: SparkSession, folder: str, *, payload: bool = True) -> DataFrame:
    """Every page record of a finished archive, one row each.

    Checks each stored payload against its length and digest.  For revisit
    records both are those of the page they refer to, and ``payload`` is null.
    Without ``payload``, that column is left out.  Only the files that the
    manifest lists are read; an empty archive gives no rows.
    """
    schema = "key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    schema += ", payload binary" if payload else ""
    files = spark.read.schema("name string, bytes long").json(f"{folder}/{MANIFEST}")
    count = files.count()

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in parse_records(io.BufferedReader(stream, 1 << 20)):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        row = _page(headers, block)
                        if not payload:
                            del row["payload"]
                        rows.append(row)
                        size += len(block)
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    texts = ["key", "url", "record_type", "refers_to", "payload_digest"]
    fields = [(n, pa.string() if n in texts else pa.binary() if n == "payload" else pa.int64()) for n in (p.split()[0] for p in schema.split(", "))]
    arrow = pa.schema(fields)
    return files.select("name").repartition(max(count, 1), "name").mapInArrow(read, schema)
