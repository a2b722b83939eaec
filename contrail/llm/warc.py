"""WARC archives as a Spark data source.

``df.write.format("warc").save(folder)`` writes one archive per partition and
``spark.read.format("warc").load(folder)`` reads archives, these or others, plain
or gzipped. Filters on header columns reach the reader, which parses a record's
headers first and jumps over the payload of a record that nobody wants: every
record written here is a gzip member that states its own length.

Each save adds archives to a folder, and a list of those it finished.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from contrail.session import new_scratch_dir

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
#: Header behind each column that a filter can reach before the payload is read.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
#: A save lists its archives in a file of its own, so saves don't replace each other's.
_LIST, _PART = "_archives-{}.json", re.compile(r"part-[0-9a-f]{32}\.warc\.gz")
_READ = 1 << 16
#: Bytes of archives that one task reads, where files are smaller than that.
_TASK_BYTES = 64 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(?:file:/*)?/", "file:///", path))


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(text: str) -> str:
    """A value that stays on its line."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def encode_record(record: dict, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers and leaves the payload out."""
    payload = record.get("payload") or b""
    revisit = record["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", record["record_type"]), ("WARC-Record-ID", f"<{record['record_id']}>"), ("WARC-Date", date),
        ("WARC-Target-URI", record.get("target_uri")), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Refers-To", revisit and f"<{record['refers_to']}>"), ("WARC-Profile", revisit and _PROFILE),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {_header_value(v)}\r\n" for k, v in fields if v) + "\r\n"
    text = head.encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(text) + packer.flush()
    # The extra field "sl" holds the member's compressed and plain length.
    size = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size, len(text) % (1 << 32))
    tail = struct.pack("<II", zlib.crc32(text), len(text) % (1 << 32))
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + tail


class _Text:
    """The plain text of an archive, decoded only as far as it is asked for.

    An archive is plain or a row of gzip members, each of one record or of many.
    """

    def __init__(self, file):
        self.file = file
        self.jump(0)

    def jump(self, at: int) -> None:
        """Go on at byte ``at`` of the file, where a member begins."""
        self.next, self.text, self.raw = at, b"", b""
        self._read()
        self._start_gzip()

    def _read(self) -> bool:
        raw = self.file.read_at(_READ, self.next)
        self.next += len(raw)
        self.raw += raw
        return bool(raw)

    def _start_gzip(self) -> None:
        """Begin with the member at the start of ``raw``."""
        if len(self.raw) < 24:
            self._read()
        self.gzip = zlib.decompressobj(31) if self.raw[:2] == b"\x1f\x8b" else None
        self.alone, self.begun = None, False
        if self.gzip and self.raw[3] & 4 and self.raw[12:14] == b"sl":
            size, plain = struct.unpack("<II", self.raw[16:24])
            self.alone = (self.next - len(self.raw) + size, plain)

    def _more(self) -> bool:
        if self.gzip and self.gzip.eof:
            self.raw = self.gzip.unused_data
            self._start_gzip()
        if not self.raw and not self._read():
            return False
        self.begun = True
        if self.gzip:
            self.text += self.gzip.decompress(self.raw, _READ)
            self.raw = self.gzip.unconsumed_tail
        else:
            self.text, self.raw = self.text + self.raw, b""
        return True

    def lone_record(self) -> tuple[int, int] | None:
        """Where the member ends and its plain length, if nothing of it was decoded yet and it states both."""
        return None if self.begun else self.alone

    def until(self, mark: bytes, most: float = math.inf) -> bytes:
        """The text up to the end of the first ``mark``; empty, with nothing taken, if ``most`` bytes have none."""
        start = 0
        while (found := self.text.find(mark, start)) < 0:
            start = max(0, len(self.text) - len(mark) + 1)
            if len(self.text) >= most or not self._more():
                return b""
        end = found + len(mark)
        if end > most:
            return b""
        out, self.text = self.text[:end], self.text[end:]
        return out

    def take(self, size: int) -> bytes:
        chunks = []
        while size > len(self.text):
            chunks.append(self.text)
            size -= len(self.text)
            self.text = b""
            if not self._more():
                raise ValueError("the archive ends inside a record")
        chunks.append(self.text[:size])
        self.text = self.text[size:]
        return b"".join(chunks)

    def skip(self, size: int) -> None:
        while size > len(self.text):
            size -= len(self.text)
            self.text = b""
            if self.gzip is None:
                # Plain text needs no decoding: go on behind it.
                self.next, self.raw = self.next - len(self.raw) + size, b""
                return
            if not self._more():
                return
        self.text = self.text[size:]


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, colon, v in lines if colon}


def read_archive(file, wanted: dict[str, set], payload: str) -> Iterator[tuple]:
    """Records of an open archive as tuples of :data:`SCHEMA`.

    ``wanted`` maps header columns to accepted values. ``payload`` is ``read``,
    ``check`` (compare it with its digest, then drop it) or ``skip``.
    """
    text = _Text(file)
    while True:
        lone = text.lone_record()
        head = text.until(b"\r\n\r\n")
        if not head:
            return
        fields = _fields(head)
        left = length = int(fields.get("content-length", 0))
        row = {c: fields.get(h) for c, h in HEADERS.items()}
        for c in ("record_id", "refers_to"):
            row[c] = row[c] and row[c].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].partition(":")[2]
        if all(row[c] in values for c, values in wanted.items()):
            count, body = length, None
            if fields.get("content-type", "").startswith("application/http"):
                http = text.until(b"\r\n\r\n", length)
                left -= len(http)
                count = int(_fields(http).get("content-length", left))
            if payload != "skip" and row["record_type"] != "revisit":
                body, left = text.take(left), 0
                if row["payload_digest"] and digest(body) != row["payload_digest"]:
                    raise ValueError(f"the payload of {row['record_id']} doesn't match its digest")
            yield (*row.values(), count, body if payload == "read" else None)
        if lone and lone[1] == (len(head) + length + 4) % (1 << 32):
            text.jump(lone[0])
        else:
            text.skip(left + 4)


@dataclass
class Archives(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path, self.payload, self.wanted = options["path"], options.get("payload", "read"), {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if column in HEADERS and values is not None:
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (isinstance(f, IsNotNull) and column == "record_type"):
                yield f

    def partitions(self) -> list[Archives]:
        """Archives in groups of about equal size; files of failed tasks are on no list and stay out."""
        store, root = _open(self.path)
        found = {i.path: i.size for i in store.get_file_info(fs.FileSelector(root))}
        listed = set()
        for path in found:
            if re.fullmatch(_LIST.format("[0-9a-f]{32}"), posixpath.basename(path)):
                with store.open_input_stream(path) as f:
                    listed.update(json.loads(f.read()))
        archives = (p for p in found if re.search(r"\.warc(\.gz)?$", p))
        paths = sorted(p for p in archives if (name := posixpath.basename(p)) in listed or not _PART.fullmatch(name))
        groups, room = [], 0
        for path in paths:
            if found[path] > room:
                groups.append(Archives([]))
                room = _TASK_BYTES
            groups[-1].paths.append(path)
            room -= found[path]
        return groups or [Archives([])]

    def read(self, partition: Archives) -> Iterator[tuple]:
        store, _ = _open(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as file:
                yield from read_archive(file, self.wanted, self.payload)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Each attempt of a task writes a file of its own; only those of tasks that ended well are listed."""

    def __init__(self, options):
        self.path = options["path"]
        self.date = options.get("date", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _open(self.path)
        store.create_dir(root, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(posixpath.join(root, name), compression=None) as out:
            for batch in iterator:
                for i in range(0, len(batch), 100):
                    out.write(b"".join(encode_record(r, self.date) for r in batch.slice(i, 100).to_pylist()))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _open(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(posixpath.join(root, _LIST.format(uuid.uuid4().hex))) as out:
            out.write(json.dumps(sorted(m.name for m in messages if m)).encode())


class WarcDataSource(DataSource):
    """Options: ``path``; ``payload`` (``read``, ``check`` or ``skip``) for reading, ``date`` for writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced; save to a new folder")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, key: str = "page_id", uri: str = "url", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Pages as records to write: the first page with a payload is the response, later ones revisit it.

    First is the smallest key. Payloads under ``min_bytes`` are always written in
    full, NULL is an empty payload, and rows that share the first key are all
    responses. A NULL key comes after all others.
    """
    payload = F.coalesce(F.encode(html, "UTF-8"), F.encode(F.lit(""), "UTF-8"))
    rows = pages.select(F.col(key).alias("key"), F.col(uri).alias("target_uri"), payload.alias("payload")).withColumn("same", F.sha1("payload"))
    firsts = (
        rows.filter(F.octet_length("payload") >= min_bytes)
        .groupBy(F.col("same").alias("_same")).agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    later = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("key"))
    return rows.join(firsts, F.col("same") == F.col("_same"), "left").select(
        urn("key").alias("record_id"), F.when(later, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(later, urn("first")).alias("refers_to"), F.lit(None).cast("string").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), "payload",
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared scratch folder and report the records read back from them."""
    spark = pages.sparkSession
    register_warc(spark)
    folder = new_scratch_dir(spark, "warc")
    page_records(pages).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").option("payload", "check").load(folder)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri",
    )
