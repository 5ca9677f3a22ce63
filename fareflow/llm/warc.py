"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own. The index sorts
all captures by reversed-host URL key into compressed blocks; every index file
ends with a sparse directory of its blocks. A lookup finds the file, then the
block, then the line by binary search, and reads only the record's own range.

Files are written by tasks through ``pyarrow.fs``, so the folder may be in any
store it knows. Each attempt of a task has a file of its own, and only the files
that the stored tables name count, so lost executors and repeated attempts do
no harm.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache
from math import ceil
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.workspace import materialize, run_folder

#: Payloads from this size on are stored once and revisited.
MIN_REVISIT_BYTES = 100
BLOCK_LINES = 1000
ARCHIVE_BYTES = 1 << 30

#: Record bytes that one task reads back.
READ_BYTES = 64 << 20
#: Stands for a missing page id in keys.
NO_ID = -(1 << 63)

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:x-page:"


def store_address(folder: str) -> str:
    """The folder as ``pyarrow.fs`` names it, which doesn't know all schemes that Spark takes."""
    scheme, _, rest = folder.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    return f"/dbfs/{rest.lstrip('/')}" if scheme == "dbfs" else folder


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder, and the path in it."""
    return fs.FileSystem.from_uri(store_address(folder))


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels reversed, then port, path and query, no scheme or fragment."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", (url or "").strip())
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    if not host:
        return url
    known = {"http": 80, "https": 443}.get(parts.scheme)
    labels = ",".join(reversed(host.rstrip(".").split(".")))
    return f"{labels}{f':{port}' if port and port != known else ''}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{uuid.uuid4().urn if page_id == NO_ID else f'{_PAGE}{page_id}'}>",
        f"WARC-Target-URI: {address}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"WARC-Profile: {_PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n") + packer.flush()


@dataclass
class Capture:
    page_id: int | None
    url: str
    kind: str
    digest: str
    refers_to: int | None
    payload_bytes: int
    payload: bytes | None


def parse(data: bytes) -> Capture:
    """Read one record back. A response's size and digest are taken from its payload."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def name(field: str) -> int | None:
        urn = fields[field].strip("<>")
        return int(urn.removeprefix(_PAGE)) if urn.startswith(_PAGE) else None

    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        return Capture(name("WARC-Record-ID"), fields["WARC-Target-URI"], "revisit", digest, name("WARC-Refers-To"), size, None)
    digest = hashlib.sha256(payload).hexdigest()
    return Capture(name("WARC-Record-ID"), fields["WARC-Target-URI"], "response", digest, None, len(payload), payload)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record; return where each record lies.

    Among equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the smallest
    ``page_id`` is the response that the others revisit. A null ``html`` is an
    empty payload. Pages without an id get a record id of their own, and no other
    page revisits them. Returns ``url_key, page_id, file, offset, length``, stored,
    with ``NO_ID`` for a missing id.
    """
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page_id"), "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload")
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.length("payload") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min(F.nullif("page_id", F.lit(NO_ID))).alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to")
    rows = rows.join(revisits.distinct(), ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        store.create_dir(root, recursive=True)
        out, path, at = None, "", 0
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    path, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                data = record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                out.write(data)
                found.append((url_key(row["url"]), row["page_id"], path, at, len(data)))
                at += len(data)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*found)], names=["url_key", "page_id", "file", "offset", "length"]
                )
        if out is not None:
            out.close()

    located = rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(
        run, "url_key string, page_id long, file string, offset long, length long"
    )
    return materialize(located, "captures")


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> list[tuple[str, int, str]]:
    """Write the sorted index; return each file with its first key, in order.

    Only this list, one entry for each task's file, leaves the executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        lines: list[tuple] = []
        directory: list[tuple] = []
        out, at = None, 0
        path = f"index-{uuid.uuid4().hex}.cdx"

        def block(lines: list[tuple]) -> int:
            data = zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode())
            out.write(data)
            directory.append((*lines[0][:2], at, len(data)))
            return len(data)

        for batch in batches:
            if batch.num_rows and out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{path}", compression=None)
            lines += zip(*(c.to_pylist() for c in batch.columns))
            while len(lines) >= block_lines:
                at += block(lines[:block_lines])
                del lines[:block_lines]
        if lines:
            at += block(lines)
        if out is not None:
            listed = zlib.compress(json.dumps(directory).encode())
            out.write(listed + len(listed).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([directory[0][0]]), pa.array([directory[0][1]]), pa.array([path])], names=["url_key", "page_id", "file"]
            )

    ordered = captures.select("url_key", "page_id", "file", "offset", "length")
    ordered = ordered.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id", "file", "offset")
    rows = ordered.mapInArrow(run, "url_key string, page_id long, file string").collect()
    return sorted((r["url_key"], r["page_id"], r["file"]) for r in rows)


class Reader:
    """Finds and reads captures by key; keeps the last index block and some open files."""

    def __init__(self, folder: str, files: list[tuple[str, int, str]]):
        self.store, self.root = file_store(folder)
        self.files, self.keys = files, [f[:2] for f in files]
        self.open = lru_cache(32)(lambda file: self.store.open_input_file(f"{self.root}/{file}"))
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(4)(self._block)

    def _directory(self, file: str) -> tuple[list, list]:
        source = self.open(file)
        size = source.size()
        length = int.from_bytes(source.read_at(8, size - 8), "little")
        listed = json.loads(zlib.decompress(source.read_at(length, size - 8 - length)))
        return [tuple(e[:2]) for e in listed], [e[2:] for e in listed]

    def _block(self, file: str, offset: int, length: int) -> tuple[list, list]:
        lines = [x.split("\t") for x in zlib.decompress(self.open(file).read_at(length, offset)).decode().split("\n")]
        return [(x[0], int(x[1])) for x in lines], [(x[2], int(x[3]), int(x[4])) for x in lines]

    def find(self, key: tuple[str, int]) -> Iterator[Capture]:
        """All captures under a key, of which there is one unless rows were repeated."""
        # equal keys may have begun in the file and block before the one that starts with them
        for i in range(max(bisect_left(self.keys, key) - 1, 0), bisect_right(self.keys, key)):
            file = self.files[i][2]
            firsts, places = self.directory(file)
            for j in range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key)):
                keys, entries = self.block(file, *places[j])
                for archive, offset, length in entries[bisect_left(keys, key) : bisect_right(keys, key)]:
                    yield parse(self.open(archive).read_at(length, offset))


def read_back(
    captures: DataFrame, folder: str, files: list[tuple[str, int, str]], task_bytes: int = READ_BYTES
) -> DataFrame:
    """Look up captures by ``url_key, page_id`` and read their records.

    Requests are sorted, so a task reads each index block and directory about once.
    The records' ``length`` sets the number of tasks: one for each ``task_bytes``, and
    as many as run at once.
    """
    total = captures.agg(F.sum("length")).first()[0] or 0
    tasks = max(captures.sparkSession.sparkContext.defaultParallelism, ceil(total / task_bytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(folder, files)
        for batch in batches:
            found = [c for key in zip(*(c.to_pylist() for c in batch.columns)) for c in reader.find(key)]
            columns = {
                "page_id": pa.array([c.page_id for c in found], pa.int64()),
                "url": pa.array([c.url for c in found], pa.string()),
                "payload_bytes": pa.array([c.payload_bytes for c in found], pa.int64()),
                "payload_digest": pa.array([c.digest for c in found], pa.string()),
                "record_type": pa.array([c.kind for c in found], pa.string()),
                "refers_to": pa.array([c.refers_to for c in found], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    keys = captures.select("url_key", "page_id").distinct().repartitionByRange(tasks, "url_key", "page_id")
    return keys.sortWithinPartitions("url_key", "page_id").mapInArrow(
        run,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


def archive(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages as archives with their index, then read every record back through it."""
    folder = folder or run_folder(pages.sparkSession, "archive")
    captures = write_archives(pages, folder)
    return read_back(captures, folder, write_index(captures, folder))
