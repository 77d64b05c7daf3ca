"""Write pages to sharded WARC archives and read them back.

Records are range-sorted by page. The borders of the shards are exact ranks of page_ids and not
drawn from a sample, so the same pages always give the same files. Within a shard, files are closed once their compressed size passes a limit; every record is a gzip
member of its own, with headers and digests made anew from the payload. A file is written
under a temporary name unique to the task attempt and then renamed, so an attempt that is
lost leaves nothing that counts; retries produce the same bytes under the same final name.
The manifest lists the files of an archive, and readers open only those.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.operators.numbering import number_rows

FILE_BYTES = 1 << 30
#: Payload per shard, which one task writes. Very large archives get larger shards instead of
#: more than MAX_SHARDS, so the list of borders stays small.
SHARD_BYTES, MAX_SHARDS = 64 << 20, 50_000
DATE = "2024-01-01T00:00:00Z"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "file string, shard int, records long, bytes long, first_page long, last_page long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a URI as Spark writes it, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'page:{page_id}')}>"


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: the page as an HTTP response. A revisit carries the HTTP header
    and the digest and length of its payload, but not the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join((url or "").split()) or f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Page-ID": str(page_id),
        "Page-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(refers_to), "Refers-To-Page-ID": str(refers_to)}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    text = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return gzip.compress(text, compresslevel=6, mtime=0)


class _Shard:
    """The files of one shard, rolled by compressed size."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.files, self.root = _file_system(folder)
        self.shard, self.limit, self.done, self.out = shard, limit, 0, None

    def write(self, page_id: int, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.temporary = posixpath.join(self.root, f"_temporary-{uuid.uuid4().hex}")
            self.out, self.count, self.size, self.first = self.files.open_output_stream(self.temporary, compression=None), 0, 0, page_id
        self.out.write(record)
        self.count, self.size, self.last = self.count + 1, self.size + len(record), page_id
        if self.size >= self.limit:
            yield self.close()

    def close(self) -> tuple:
        self.out.close()
        self.out = None
        name = f"pages-{self.shard:05d}-{self.done:05d}.warc.gz"
        self.files.move(self.temporary, posixpath.join(self.root, name))
        self.done += 1
        return name, self.shard, self.count, self.size, self.first, self.last


def _borders(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """First page_id of every shard but the first; shards hold equally many rows."""
    rows, size = pages.agg(F.count(F.lit(1)), F.sum(F.octet_length("payload"))).first()
    shards = min(MAX_SHARDS, -(-(size or 0) // shard_bytes))
    if shards < 2:
        return np.zeros(0, np.int64)
    numbered = number_rows(pages.select("page_id"), [], ["page_id"], start=0, name="rank")
    firsts = numbered.where((F.col("rank") > 0) & (F.col("rank") % -(-rows // shards) == 0)).select("page_id")
    return np.unique([row.page_id for row in firsts.collect()])


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, min_revisit_bytes: int = 0,
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files below the URI ``folder``
    and return the manifest, which is also written there.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest page_id is a response and the others are revisits of it. A null html is an empty
    payload. Rows without a page_id are left out; rows that repeat one are written one by one,
    as responses where their payload is first seen under that page_id."""
    files, root = _file_system(folder)
    files.create_dir(root, recursive=True)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("_sha", F.sha1("payload"))
    size = F.octet_length("payload")
    firsts = pages.where(size >= min_revisit_bytes).groupBy("_sha").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    repeats = pages.where(size >= min_revisit_bytes).select("page_id", "_sha").join(firsts.where("_n > 1").drop("_n"), "_sha").where(
        "page_id > refers_to").distinct()
    # Notes on repeats travel with the pages through the one sort, next to the page they mean.
    both = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        repeats.withColumns({"url": F.lit(None).cast("string"), "payload": F.lit(None).cast("binary")}))
    borders = _borders(pages, shard_bytes)

    @F.arrow_udf("int")
    def shard_of(page_id: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, page_id.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    ranged = both.withColumn("_shard", shard_of("page_id")).repartitionById(len(borders) + 1, F.col("_shard")).sortWithinPartitions(
        "page_id", "_sha", F.col("refers_to").desc_nulls_last(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known = None, (None, None, None)
        rows = lambda found: pa.RecordBatch.from_pylist([dict(zip(FIELDS, row, strict=True)) for row in found], schema=_FILES)
        for batch in batches:
            if shard is None and len(batch):
                shard = _Shard(folder, batch.column(5)[0].as_py(), file_bytes)
            for page_id, url, payload, sha, refers_to in zip(*(column.to_pylist() for column in batch.columns[:5]), strict=True):
                if payload is None:
                    known = (page_id, sha, refers_to)
                    continue
                target = known[2] if known[:2] == (page_id, sha) else None
                yield from (rows([file]) for file in shard.write(page_id, _record(page_id, url, payload, target)))
        if shard and shard.out:
            yield rows([shard.close()])

    manifest = posixpath.join(folder, "manifest")
    ranged.select("page_id", "url", "payload", "_sha", "refers_to", "_shard").mapInArrow(write, FILES).write.parquet(manifest)
    return pages.sparkSession.read.schema(FILES).parquet(manifest)


FIELDS = [part.split()[0] for part in FILES.split(", ")]
_FILES = pa.schema([("file", pa.string()), ("shard", pa.int32()), *((name, pa.int64()) for name in FIELDS[2:])])


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of a decompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        content = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} does not end where it should")
        yield headers, content


def read_archive(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the archive's files; digests of responses are checked against their payload.

    ``payload_bytes`` and ``payload_digest`` are of the full payload, for revisits too;
    ``payload`` is null for revisits and if ``payloads`` is false."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found, size = [], 0
                with files.open_input_stream(posixpath.join(root, name), compression=None) as raw, gzip.open(raw) as stream:
                    for headers, content in _read_records(stream):
                        if payload_digest(content) != headers["WARC-Block-Digest"].removeprefix("sha1:"):
                            raise ValueError(f"record {headers['WARC-Record-ID']} does not match its digest")
                        content = content.partition(b"\r\n\r\n")[2]
                        digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                        if kind == "response" and payload_digest(content) != digest:
                            raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
                        refers_to = headers.get("Refers-To-Page-ID")
                        url = headers["WARC-Target-URI"]
                        kept = content if payloads and kind == "response" else None
                        found.append((int(headers["Page-ID"]), None if url.startswith("urn:page:") else url, int(headers["Page-Length"]),
                                      digest, kind, int(refers_to) if refers_to else None, kept))
                        size += 200 + len(kept or b"")
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), schema)], schema=schema)
                            found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), schema)], schema=schema)

    return manifest.select("file").repartition(F.col("file")).mapInArrow(read, RECORDS)
