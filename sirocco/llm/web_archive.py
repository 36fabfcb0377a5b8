"""Web pages as WARC records inside ZIP packages, and a reader that leaves the packages unpacked.

A package stores (without compressing them again) a file of compressed WARC
records and an index of their places. The reader takes the places of the
members from the ZIP directory, which may be of the 64-bit kind, then those of
the records from the index, and reads just the ranges of bytes that it needs.
"""

from __future__ import annotations

import hashlib
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.llm.storage import open_input, replacing

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END, END64, LOCATOR = struct.Struct("<4s4H2LH"), struct.Struct("<4sQ2H2L4Q"), struct.Struct("<4sLQL")
ENTRY, LOCAL = struct.Struct("<4s6H3L5H2L"), struct.Struct("<4s5H3L2H")


class ZipPackage:
    """The stored members of a ZIP file, readable in ranges."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, 2)
        tail = self._read(max(0, size - 65_557), 65_557)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError("not a ZIP file")
        _, _, _, _, count, length, start, _ = END.unpack_from(tail, at)
        if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
            where = at - LOCATOR.size
            if where < 0 or tail[where:where + 4] != b"PK\x06\x07":
                raise ValueError("the 64-bit directory of a ZIP file is missing")
            *_, count, length, start = END64.unpack(self._read(LOCATOR.unpack_from(tail, where)[2], END64.size))
        directory, at = self._read(start, length), 0
        self.members: dict[str, tuple[int, int]] = {}
        for _ in range(count):
            (_, _, _, _, method, _, _, _, packed, full, name, extra, comment, _, _, _, offset) = ENTRY.unpack_from(directory, at)
            at += ENTRY.size
            fields = self._wide(directory[at + name:at + name + extra])
            # The 64-bit values stand in this order, and only for fields that are too small for them.
            full, packed, offset = (next(fields) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            if method == 0:
                self.members[directory[at:at + name].decode("utf-8")] = offset, packed
            at += name + extra + comment

    @staticmethod
    def _wide(extra: bytes) -> Iterator[int]:
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<2H", extra)
            if kind == 1:
                yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
            extra = extra[4 + length:]

    def _read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def start(self, name: str) -> int:
        """Where the bytes of a member begin in the file."""
        offset, _ = self.members[name]
        header = LOCAL.unpack(self._read(offset, LOCAL.size))
        return offset + LOCAL.size + header[-2] + header[-1]

    def read(self, name: str) -> bytes:
        return self._read(self.start(name), self.members[name][1])


def record(kind: str, key: int, url: str | None, digest: str, size: int, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record of kind ``response``, or ``revisit``, which has the headers of its response but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload if kind == "response" else b"")
    address = re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    refers = f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Profile: {REVISIT}\r\n" if kind == "revisit" else ""
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{key}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {address}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{refers}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}\r\n\r\n")
    return head.encode("utf-8", "replace") + body + b"\r\n\r\n"


def headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields at the beginning of a block, names in lower case, and what follows them."""
    head, _, rest = block.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, rest


class _Sink:
    """What zipfile needs of a stream that cannot go back."""

    def __init__(self, out):
        self.write = out.write

    def flush(self) -> None:
        pass


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page to packages in ``folder``; returns their ``path`` s.

    Of pages with equal payloads of at least ``least`` bytes, that with the smallest key is a response and the others
    revisit it. The payload is the page in UTF-8, empty for null. Rows without a key are left out; keys are distinct.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = (pages.where(F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), payload.alias("html"),
                    F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")))
    again = (rows.where(F.col("size") >= least).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.wacz"
        with replacing(path) as out, zipfile.ZipFile(_Sink(out), "w", zipfile.ZIP_STORED) as package:
            index, at = [], 0
            with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                while batch is not None:
                    for start in range(0, batch.num_rows, 500):
                        for k, address, text, digest, size, first in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                            kind = "response" if first is None or first == k else "revisit"
                            raw = record(kind, k, address, digest, size, text.encode("utf-8", "replace"), first, date)
                            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                            packed = packer.compress(raw) + packer.flush()
                            member.write(packed)
                            index.append(f"{k} {at} {len(packed)}\n")
                            at += len(packed)
                    batch = next(batches, None)
            package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path]})

    written = rows.join(again, "digest", "left").select("key", "url", "html", "digest", "size", "first")
    paths = sorted(r["path"] for r in written.mapInArrow(write, "path string").collect())
    return pages.sparkSession.createDataFrame([(p,) for p in paths], "path string")


def record_places(packages: DataFrame, run: int = 4 << 20) -> DataFrame:
    """``(path, start, lengths)``: runs of neighbouring records in the packages ``(path)``, of about ``run`` bytes each."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_input(path) as file:
                    package = ZipPackage(file)
                    base, rows, size = package.start(RECORDS), [], run
                    for line in package.read(INDEX).splitlines():
                        at, length = map(int, line.split()[1:])
                        if size >= run:
                            rows.append((path, base + at, []))
                            size = 0
                        rows[-1][2].append(length)
                        size += length
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["path", "start", "lengths"])

    return packages.mapInArrow(locate, "path string, start long, lengths array<long>")


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the packages ``(path)``, read in place.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (for revisits, the page that has the payload),
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``payload`` (null for revisits, and if
    ``payloads`` is false). A response whose payload does not have its digest raises an error.
    """
    page = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">"))

    def parse(raw: bytes) -> tuple:
        head, block = headers(raw)
        http, payload = headers(block[:int(head["content-length"])])
        kind, digest = head["warc-type"], head["warc-payload-digest"].removeprefix("sha256:")
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {head['warc-record-id']} is damaged")
        response = kind == "response"
        return (page(head["warc-record-id"]), head["warc-target-uri"], kind, None if response else page(head["warc-refers-to"]),
                len(payload) if response else int(http["content-length"]), digest, payload if response and payloads else None)

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                with open_input(path) as file:
                    file.seek(start)
                    rows = [parse(zlib.decompress(file.read(length), 31)) for length in lengths]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    parts = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return record_places(packages).repartition(parts).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "payload binary")
