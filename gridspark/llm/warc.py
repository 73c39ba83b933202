"""Web archives (WARC): writing pages, and reading archives in byte ranges.

An archive is a chain of gzip members, one for each record, without an index. To read one
large file by many tasks, it is cut into byte ranges. A task looks for the gzip magic number
in its range and takes a place for a member only if it decodes to a WARC header, since the
magic number also turns up inside compressed data. From there on members follow one
another. A task owns the records that start in its range, and reads the last one to its end.

Files are opened through Arrow's filesystems: local and shared folders, ``hdfs``, ``s3``,
``gs`` and ``abfs`` addresses.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import materialize

RANGE_BYTES = 32 << 20
LEAST_SHARED_BYTES = 100

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 18
_RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, "
    "payload_digest string, payload binary, path string, offset bigint"
)


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", path))


def _record(kind: str, record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record. A revisit has the HTTP head of its page, but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", uri),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(folder)
        path, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{path}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    kind = "revisit" if row["refers_to"] else "response"
                    record = _record(kind, row["record_id"], row["uri"], row["payload"], row["digest"], row["refers_to"])
                    out.write(record)
                    size += len(record)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path}"]), pa.array([size])], names=["path", "bytes"])

    return write


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` to archives in ``folder``; returns their ``path, bytes``.

    The payload is the page in UTF-8; a null page is empty, and a null address is an empty
    one. Of pages with equal payloads of at least 100 bytes, the one with the smallest key is
    stored and the others refer to it; smaller payloads are always stored. A record's id is
    ``urn:page:<key>``. Rows with a null key are stored in full, under an id of their own.
    Rows that share a key are written each, and all refer to the stored one if they aren't it.

    Every attempt of a task writes a file of its own, and only files of finished tasks are
    returned, so a repeated task never doubles a record.
    """
    store, base = _open_store(folder)
    store.create_dir(base, recursive=True)
    full = pages.select(
        F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("uri"),
        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        full.where((F.octet_length("payload") >= LEAST_SHARED_BYTES) & F.col("key").isNotNull())
        .groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    )
    named = F.concat(F.lit("urn:page:"), F.col("key").cast("string"))
    records = full.join(materialize(shared.drop("pages")), "digest", "left").select(
        F.coalesce(named, F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record_id"), "uri", "payload", "digest",
        F.when(F.col("first") != F.col("key"), F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
    )
    return materialize(records.mapInArrow(_writer(folder), "path string, bytes bigint"))


class _Range:
    """A window over a file that is read forward in steps."""

    def __init__(self, source: pa.NativeFile, start: int):
        self.source, self.at, self.held = source, start, bytearray()
        source.seek(start)

    def more(self) -> bool:
        step = self.source.read(_READ)
        self.held += step
        return bool(step)

    def skip(self, count: int) -> None:
        del self.held[:count]
        self.at += count


def _member(window: _Range) -> bytes | None:
    """The content of the gzip member at the window's start, which moves behind it; else None."""
    unzip, parts, used, checked = zlib.decompressobj(31), [], 0, False
    while True:
        if used == len(window.held) and not window.more():
            return None
        step = window.held[used:]
        try:
            parts.append(unzip.decompress(step))
        except zlib.error:
            return None
        used = len(window.held) - len(unzip.unused_data)
        if not checked and (len(parts[0]) >= 5 or unzip.eof or len(parts) > 1):
            if not b"".join(parts).startswith(b"WARC/"):
                return None
            checked = True
        if unzip.eof:
            window.skip(used)
            return b"".join(parts)


def _members(source: pa.NativeFile, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
    """The members that start in the byte range, with their offsets."""
    window = _Range(source, start)
    while window.at < stop:
        found = window.held.find(_MAGIC)
        if found < 0:
            window.skip(max(0, len(window.held) - len(_MAGIC) + 1))
            if not window.more():
                return
            continue
        window.skip(found)
        at = window.at
        if at >= stop:
            return
        content = _member(window)
        if content is None:
            window.skip(1)
        else:
            yield at, content


def parse_record(content: bytes) -> dict:
    """A record's fields and payload; the payload of an HTTP response is its body."""
    head, _, rest = content.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    block = rest[: int(size)] if size.isdecimal() else rest
    kind = fields.get("warc-type")
    web = fields.get("content-type", "").lower().startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if web else (b"", b"", block)
    length, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if kind == "revisit":
        told = re.search(rb"(?im)^content-length:\s*(\d{1,18})\s*$", http)
        length = int(told[1]) if told else None
        named = re.fullmatch("sha-?256:([0-9a-fA-F]{64})", fields.get("warc-payload-digest", ""))
        digest, payload = named[1].lower() if named else None, None
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload,
    }


def _reader(with_payload: bool):
    schema = pa.schema(
        [(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _RECORD.split(", "))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = _open_store(part["path"])
                with store.open_input_file(path) as source:
                    held, size = [], 0
                    for offset, content in _members(source, part["start"], part["stop"]):
                        record = parse_record(content) | {"path": part["path"], "offset": offset}
                        if not with_payload:
                            record["payload"] = None
                        held.append(record)
                        size += len(content) if with_payload else 500
                        if size > _READ * 16:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema=schema)

    return read


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """One row per record of the gzipped archives in ``files`` (``path``, ``bytes``).

    Columns: ``record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest`` (SHA-256 in hex), ``payload, path, offset``. For a revisit, size and
    digest are those of the page it stands for, as far as the record tells them, and the
    payload is null. Without ``with_payload`` it is always null.

    Bytes that belong to no WARC record are passed over. An empty archive has no rows, and
    a file that is listed twice is read twice. Rows with a null path or size are ignored.
    """
    ranges = files.where("path IS NOT NULL AND bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(range_bytes).cast("bigint"))).alias("start")
    ).withColumn("stop", F.col("start") + range_bytes)
    tasks = max(1, ranges.count())
    return ranges.repartitionByRange(tasks, "path", "start").mapInArrow(_reader(with_payload), _RECORD)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The ``path, bytes`` of all ``.warc.gz`` files in a folder."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return found.select("path", F.col("length").alias("bytes"))
