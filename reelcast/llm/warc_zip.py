"""Web archives packed in ZIP files: WARC records that are read where they lie.

A package is a ZIP file whose members are stored, not compressed: WARC files, in which
every record is a gzip member of its own, and an index of record offsets.  The
reader finds the members through the ZIP directory (also in its 64-bit form), takes
the offsets from the index, and fetches just the byte ranges of the records, so
nothing is extracted and one large package is read by many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.shared import in_batches, written

#: A task starts another package after so many bytes of records.
PACKAGE_BYTES = 1 << 30
#: Records are fetched in ranges of about this size.
RANGE_BYTES = 4 << 20
_WARC, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
_UNSET = 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A file in a ZIP package; ``start`` is the offset of its bytes."""

    name: str
    stored: bool
    start: int
    size: int


def open_path(path: str, write: bool = False) -> BinaryIO:
    """A file on any store that Arrow reaches: local or shared folders, HDFS, S3, GCS."""
    from pyarrow import fs

    path = re.sub(r"^file:/+", "/", path)
    path = re.sub(r"^s3[an]://", "s3://", path)
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_output_stream(inner) if write else store.open_input_file(inner)


def _range(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) < size:
        raise ValueError(f"the package ends within a range of {size} bytes at {start}")
    return data


def members(file: BinaryIO) -> list[Member]:
    """The members of a ZIP package from its central directory."""
    size = file.seek(0, 2)
    tail_start = max(0, size - (1 << 16) - 22)
    tail = _range(file, tail_start, size - tail_start)
    at = tail.rfind(_END)
    if at < 0:
        raise ValueError("no ZIP directory: the package is cut short or no ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if at >= 20 and tail[at - 20:at - 16] == _LOCATOR64:
        end64 = _range(file, struct.unpack_from("<Q", tail, at - 12)[0], 56)
        if end64[:4] != _END64:
            raise ValueError("the 64-bit ZIP directory is not where its locator says")
        count, length, start = struct.unpack_from("<QQQ", end64, 32)
    directory = _range(file, start, length)
    found, at = [], 0
    for _ in range(count):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, just the values that do not fit above
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(wide) if full == _UNSET else full
                packed = next(wide) if packed == _UNSET else packed
                offset = next(wide) if offset == _UNSET else offset
            extra = extra[4 + width:]
        local = _range(file, offset, 30)
        if local[:4] != _LOCAL:
            raise ValueError(f"no member where the directory puts {name}")
        found.append(Member(name, method == 0, offset + 30 + sum(struct.unpack_from("<HH", local, 26)), packed))
        at += 46 + name_size + extra_size + note_size
    return found


def record_places(file: BinaryIO) -> Iterator[tuple[int, int]]:
    """Offset in the package and length of every record of its stored WARC members."""
    found = members(file)
    archives = {m.name: m for m in found if m.stored and re.search(r"\.warc(\.gz)?$", m.name)}
    indexed = set()
    for index in found:
        if index.stored and re.search(r"\.cdxj?$", index.name):
            for line in _range(file, index.start, index.size).splitlines():
                entry = json.loads(line[line.index(b"{"):])
                archive = archives[entry["filename"]]
                indexed.add(archive.name)
                yield archive.start + int(entry["offset"]), int(entry["length"])
    for name, archive in archives.items():
        if name not in indexed:
            yield from _scan(file, archive)


def _scan(file: BinaryIO, archive: Member) -> Iterator[tuple[int, int]]:
    """Record places of a gzipped WARC member without an index, found by reading it through."""
    start = at = archive.start
    end = archive.start + archive.size
    unpack, left = zlib.decompressobj(31), b""
    while at < end or left:
        if not left:
            left = _range(file, at, min(1 << 16, end - at))
            at += len(left)
        unpack.decompress(left)
        left = unpack.unused_data
        if unpack.eof:
            yield start, at - len(left) - start
            start, unpack = at - len(left), zlib.decompressobj(31)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """A record's id, URL, type, referred id and payload with its size and digest.

    A revisit has no payload; size and digest are those of the record it refers to.
    """
    head, _, body = (gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data).partition(b"\r\n\r\n")
    warc = _headers(head)
    body = body[:int(warc["content-length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    record = {"record_id": warc["warc-record-id"].strip("<>"), "url": warc.get("warc-target-uri"),
              "record_type": warc["warc-type"], "refers_to": None}
    if record["record_type"] == "revisit":
        return record | {"refers_to": warc["warc-refers-to"].strip("<>"), "payload": None,
                         "payload_bytes": int(_headers(http)["content-length"]),
                         "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:")}
    return record | {"payload": payload, "payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A gzipped WARC record of a web page; with ``refers_to``, a revisit without the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s+", " ", url))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=4, mtime=0)


class _Sequential:
    """Lets the ZIP writer know its place in a stream that cannot go back."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.write = stream, stream.write

    def flush(self) -> None:
        pass


def write_packages(records: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``record_id``, ``url``, ``payload`` (string) and ``refers_to`` to ZIP packages.

    Returns the ``path`` and number of ``records`` of each package.  The table must be
    written before it is used twice: every task attempt makes packages of its own,
    and only those of the attempts that succeed are in the table.  A null payload is empty.
    """
    schema = pa.schema([("path", pa.string()), ("records", pa.int64())])
    rows = records.select("record_id", "url", "payload", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = (row for batch in batches for row in zip(
            batch.column("record_id").to_pylist(), batch.column("url").to_pylist(),
            batch.column("payload").cast(pa.binary()).to_pylist(), batch.column("refers_to").to_pylist()))
        row = next(waiting, None)
        while row is not None:
            path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            index, offset = [], 0
            with open_path(path, write=True) as out, zipfile.ZipFile(_Sequential(out), "w") as package:
                with package.open(_WARC, "w", force_zip64=True) as warc:
                    while row is not None and offset < package_bytes:
                        data = format_record(row[0], row[1], row[2] or b"", row[3])
                        warc.write(data)
                        place = {"offset": offset, "length": len(data), "filename": _WARC}
                        index.append(f"{row[0]} 19700101000000 {json.dumps(place)}\n")
                        offset += len(data)
                        row = next(waiting, None)
                package.writestr(_INDEX, "".join(index))
            yield from in_batches([(path, len(index))], schema)

    return rows.mapInArrow(run, "path string, records long")


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the packages whose ``path`` the table holds.

    Columns: ``record_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1) and, if asked for, ``payload``.  A package without
    records gives no row; one that is cut short or damaged fails the job.
    """
    places = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])
    names = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    types = [pa.string()] * 4 + [pa.int64(), pa.string()]
    kinds = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    if with_payload:
        names, types, kinds = [*names, "payload"], [*types, pa.binary()], f"{kinds}, payload binary"
    schema = pa.schema(list(zip(names, types)))

    def ranges(path: str) -> Iterator[tuple]:
        """Neighbouring records together, up to the size of a range."""
        start, lengths = 0, []
        with open_path(path) as file:
            for offset, length in record_places(file):
                if lengths and (offset != start + sum_so_far or sum_so_far >= RANGE_BYTES):
                    yield path, start, lengths
                    lengths = []
                if not lengths:
                    start, sum_so_far = offset, 0
                lengths.append(length)
                sum_so_far += length
        if lengths:
            yield path, start, lengths

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches((row for batch in batches for path in batch.column("path").to_pylist()
                               for row in ranges(path)), places)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            for batch in batches:
                for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                    with open_path(path) as file:
                        data = _range(file, start, sum(lengths))
                    at = 0
                    for length in lengths:
                        record = parse_record(data[at:at + length])
                        at += length
                        yield tuple(record[n] for n in names)

        yield from in_batches(records(), schema, width=(lambda r: len(r[-1] or b"")) if with_payload else None)

    found = packages.select("path").mapInArrow(locate, "path string, start long, lengths array<long>")
    # A fixed number of tasks: each of the few small rows stands for megabytes to read.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartition(tasks, "path", "start").mapInArrow(fetch, kinds)


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 prefix: str = "urn:page:") -> DataFrame:
    """A record per page, for :func:`write_packages`.

    Of pages with equal content that with the smallest key is archived; the others refer to it.
    A null page is empty.  Record ids are the keys after ``prefix``.
    """
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    digests = pages.select("key", F.sha2(F.col("payload").cast("binary"), 256).alias("digest"))
    first = (digests.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("digest", "first"))
    first = written(first, "repeated-payloads")  # so that Spark can split very common content in the join
    again = digests.join(first, "digest").where("key != first").select(F.col("key").alias("again"), "first")
    return pages.join(again, F.col("key") == F.col("again"), "left").select(
        F.concat(F.lit(prefix), F.col("key").cast("string")).alias("record_id"), "url", "payload",
        F.concat(F.lit(prefix), F.col("first").cast("string")).alias("refers_to"))
