"""WARC records in ZIP-packaged archives, written and read by Spark tasks.

An archive is a ZIP file with two stored (uncompressed) members: the records,
each its own gzip member as in a .warc.gz file, and an index with a line per
record.  A reader fetches the end of the file, parses the central directory
(ZIP64 too) to find where the members lie, reads the index and then fetches
records by byte range, so nothing is unpacked and a task can take any part of
an archive.

Archives lie in a folder that all executors reach, addressed by URI (file,
hdfs, s3 or gs).  Each has a new name, and only the names in the returned table
count, so a task that runs twice leaves an unused file but no wrong record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.llm.corpus import read_table
from payforge.operators.joins import ensure_checkpoint_dir, materialize

RECORDS, INDEX = "archive/data.warc.gz", "indexes/records.txt"
#: Payloads smaller than this are stored with every record.
MIN_SHARED_BYTES = 1000
#: A task begins a new archive when one has reached this size, and reads this much at a time.
ARCHIVE_BYTES, RANGE_BYTES = 256 << 20, 4 << 20

_END, _LOCATOR64, _ENTRY = b"PK\5\6", b"PK\6\7", b"PK\1\2"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


# ---- records -----------------------------------------------------------------------------


def record_id(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def record_key(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn[10:-1] else None


def pack_record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or with a revisit record if `refers_to` is given.

    Either holds the HTTP header with the payload's length; a revisit leaves
    the payload out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(key),
        "WARC-Target-URI": None if url is None else json.dumps(url)[1:-1],
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    return dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:]), rest


def unpack_record(member: bytes) -> dict:
    """The fields of a packed record; a revisit's payload is null."""
    headers, block = _headers(gzip.decompress(member))
    http, payload = _headers(block[: int(headers["Content-Length"])])
    revisit = headers["WARC-Type"] == "revisit"
    uri = headers.get("WARC-Target-URI")
    if not revisit and hashlib.sha1(payload).hexdigest() != headers["WARC-Payload-Digest"][5:]:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return {
        "page_id": record_key(headers["WARC-Record-ID"]),
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"][5:],
        "record_type": headers["WARC-Type"],
        "refers_to": record_key(headers.get("WARC-Refers-To")),
        "url": None if uri is None else json.loads(f'"{uri}"'),
        "payload": None if revisit else payload,
    }


# ---- archives ----------------------------------------------------------------------------


class _Sink:
    """An output stream that cannot seek, as object stores offer."""

    def __init__(self, stream: pa.NativeFile):
        self.write, self.flush = stream.write, stream.flush


def write_archives(records: Iterator[tuple[str, bytes]], folder: str, most_bytes: int = ARCHIVE_BYTES) -> Iterator[str]:
    """Write (record id, packed record) pairs into new archives under `folder`; yields their URIs."""
    files, path = open_folder(folder)
    following = next(records, None)
    if following:
        files.create_dir(path, recursive=True)
    while following:
        name, at, index = f"{uuid.uuid4().hex}.wacz", 0, []
        with files.open_output_stream(posixpath.join(path, name)) as out, zipfile.ZipFile(_Sink(out), "w") as archive:
            with archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                while following and at < most_bytes:
                    urn, record = following
                    member.write(record)
                    index.append(f"{at} {len(record)} {urn}\n")
                    at += len(record)
                    following = next(records, None)
            with archive.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
                member.writelines(line.encode() for line in index)
        yield f"{folder.rstrip('/')}/{name}"


class ArchiveReader:
    """Stored members of a ZIP file, read by byte range."""

    def __init__(self, uri: str):
        files, path = open_folder(uri)
        self.file = files.open_input_file(path)
        self.members = self._directory()

    def __enter__(self) -> ArchiveReader:
        return self

    def __exit__(self, *_: object) -> None:
        self.file.close()

    def _read(self, at: int, length: int) -> bytes:
        self.file.seek(at)
        return self.file.read(length)

    def _directory(self) -> dict[str, tuple[int, int]]:
        """Where each stored member's data begins, and its length."""
        size = self.file.size()
        start = max(0, size - 65_600)  # the end record, its comment of up to 65,535 bytes and the ZIP64 locator
        tail = self._read(start, size - start)
        end = tail.rfind(_END)
        if end < 0:
            raise ValueError("not a ZIP file")
        length, offset = struct.unpack_from("<2L", tail, end + 12)
        if end >= 20 and tail[end - 20 : end - 16] == _LOCATOR64:
            (end64,) = struct.unpack_from("<Q", tail, end - 12)
            length, offset = struct.unpack("<2Q", self._read(end64 + 40, 16))
        directory, members, at = self._read(offset, length), {}, 0
        while directory[at : at + 4] == _ENTRY:
            method, packed, unpacked = struct.unpack_from("<H8x2L", directory, at + 10)
            names, extras, comment = struct.unpack_from("<3H", directory, at + 28)
            (local,) = struct.unpack_from("<L", directory, at + 42)
            name = directory[at + 46 : at + 46 + names].decode()
            extra = directory[at + 46 + names : at + 46 + names + extras]
            while len(extra) >= 4:
                kind, n = struct.unpack_from("<2H", extra)
                if kind == 1:  # ZIP64: 8 bytes for each of the values that did not fit above, in this order
                    wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                    unpacked, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (unpacked, packed, local))
                extra = extra[4 + n :]
            if method == 0:
                own_names, own_extras = struct.unpack("<2H", self._read(local + 26, 4))
                members[name] = (local + 30 + own_names + own_extras, packed)
            at += 46 + names + extras + comment
        return members

    def index(self) -> Iterator[tuple[str, int, int]]:
        """Record id, position in the file and length of every record, in order."""
        first, _ = self.members[RECORDS]
        for line in self._read(*self.members[INDEX]).decode().splitlines():
            at, length, urn = line.split(" ", 2)
            yield urn, first + int(at), int(length)

    def records(self, at: int, lengths: list[int]) -> Iterator[dict]:
        """The records that follow one another from a position, fetched as one range."""
        data = self._read(at, sum(lengths))
        start = 0
        for n in lengths:
            yield unpack_record(data[start : start + n])
            start += n


# ---- Spark jobs --------------------------------------------------------------------------


def with_originals(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """`pages` with _digest and _refers_to: the largest key with an equal payload that is stored in its place."""
    pages = pages.withColumn("_digest", F.sha1(F.coalesce(F.col(html), F.lit(""))))
    shared = (
        pages.filter(F.octet_length(html) >= MIN_SHARED_BYTES)
        .groupBy("_digest")
        .agg(F.max(key).alias("_original"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1")
        .drop("_n")
    )
    other = F.col("_original").isNotNull() & ~F.col(key).eqNullSafe(F.col("_original"))
    return pages.join(shared, "_digest", "left").withColumn("_refers_to", F.when(other, F.col("_original"))).drop("_original")


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) into archives under `folder`; returns the archives' URIs.

    The payload is the html in UTF-8, empty if null.  Of rows with equal
    payloads of at least MIN_SHARED_BYTES the one with the largest page_id holds
    the payload and the others are revisits of it; rows repeating that page_id
    hold it too.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> Iterator[tuple[str, bytes]]:
            for b in batches:
                for k, url, html, digest, refers_to in zip(*(c.to_pylist() for c in b.columns)):
                    yield record_id(k), pack_record(k, url, (html or "").encode(), digest, refers_to)

        for uri in write_archives(packed(), folder):
            yield pa.RecordBatch.from_pydict({"archive": [uri]})

    rows = with_originals(pages.select("page_id", "url", "html"))
    return materialize(rows.select("page_id", "url", "html", "_digest", "_refers_to").mapInArrow(write, "archive string"))


RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
)


def read_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in `archives`.

    One pass reads the directories and indexes and deals out byte ranges, so a
    large archive is read by many tasks.  The payload of a revisit is null.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for uri in b.column(0).to_pylist():
                with ArchiveReader(uri) as archive:
                    parts: list[tuple[int, list[int]]] = []
                    held = RANGE_BYTES
                    for _, at, length in archive.index():
                        if held >= RANGE_BYTES:
                            parts.append((at, []))
                            held = 0
                        parts[-1][1].append(length)
                        held += length
                yield pa.RecordBatch.from_pydict(
                    {"archive": [uri] * len(parts), "at": [p[0] for p in parts], "lengths": [p[1] for p in parts]},
                    schema=pa.schema({"archive": pa.string(), "at": pa.int64(), "lengths": pa.list_(pa.int64())}),
                )

    names = [c.split(" ")[0] for c in RECORD_SCHEMA.split(", ")][: None if payloads else -1]
    kinds = {"record_type": pa.string(), "payload_digest": pa.string(), "url": pa.string(), "payload": pa.binary()}
    schema = pa.schema({n: kinds.get(n, pa.int64()) for n in names})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for uri, at, lengths in zip(*(c.to_pylist() for c in b.columns)):
                with ArchiveReader(uri) as archive:
                    rows = list(archive.records(at, lengths))
                yield pa.RecordBatch.from_pydict({n: [r[n] for r in rows] for n in names}, schema=schema)

    dealt = archives.mapInArrow(ranges, "archive string, at long, lengths array<long>")
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts).mapInArrow(read, RECORD_SCHEMA if payloads else RECORD_SCHEMA.rpartition(",")[0])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records as read back from the archives."""
    archives = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    return read_records(write_pages(read_table(spark, folder, "pages"), archives), payloads=False)
