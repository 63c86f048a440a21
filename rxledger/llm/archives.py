"""Web archives packaged as ZIP files: written by partition, read back record by record.

A package holds two members, both stored without compression of their own:
``archive/data.warc.gz``, one gzip block per WARC record, and
``indexes/index.cdx``, one line per record in order of URL and date, with its
place in that member.  A reader finds the members through the ZIP's central
directory (ZIP64 fields included), and then reads any record by its byte range;
nothing is extracted.  It also reads packages of other writers, which may hold
several archives and several indexes, plain or compressed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: A 32-bit field with this value has its real value in the ZIP64 extra field.
IN_ZIP64 = 0xFFFFFFFF

ENTRY = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "file string, offset bigint, length bigint"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(url: str | None) -> str:
    """A URL as a header value: without white space around or in it."""
    return "".join((url or "").split())


def record_block(
    page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None, same_as: str | None = None
) -> bytes:
    """One WARC record as a gzip block, dated ``date``.

    A response holds the payload behind a plain HTTP header.  A record that
    refers to another page, whose URL is ``same_as``, carries no payload of its own.
    """
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": one_line(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is None:
        body = f"{http}Content-Length: {len(payload)}\r\n\r\n".encode() + payload
    else:
        body = f"{http}\r\n".encode()
        head |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To-Target-URI": one_line(same_as),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page": refers_to,
            "Payload-Length": len(payload),
        }
    if page_id is not None:
        head["Page"] = page_id
    head["Content-Length"] = len(body)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value != "")
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parse_record(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, by lower-case name, and payload of one record, compressed or not."""
    if block[:2] == b"\x1f\x8b":
        block = gzip.decompress(block)
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode().split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    body = rest[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        body = body.partition(b"\r\n\r\n")[2]
    return fields, body


def index_line(url: str | None, date: str, offset: int, length: int) -> str:
    """Where a record lies, behind a key that sorts by host (last label first), path and date."""
    url = one_line(url)
    try:
        parts = urlsplit(url)
        key = ",".join(reversed((parts.hostname or "").split("."))) + ")" + (parts.path or "/") + (parts.query and f"?{parts.query}")
    except ValueError:  # a URL that cannot be taken apart
        key = url
    place = {"url": url, "filename": DATA.rpartition("/")[2], "offset": str(offset), "length": str(length)}
    return f"{key.lower()} {''.join(c for c in date if c.isdigit())} {json.dumps(place)}"


def record_places(members: dict[str, tuple[int, int]], read) -> list[tuple[int, int]]:
    """(offset in the file, length) of every record that the indexes of a package name, in order of offset.

    ``members`` is what ``stored_members`` found, ``read(at, size)`` reads the file.
    """
    data = {name.rpartition("/")[2]: at for name, (at, _) in members.items() if name.startswith("archive/")}
    places = set()
    for name, (at, size) in members.items():
        if name.startswith("indexes/") and name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            lines = read(at, size)
            lines = gzip.decompress(lines) if lines[:2] == b"\x1f\x8b" else lines
            for line in lines.decode().split("\n"):
                if "{" in line and not line.startswith("!"):  # "!" begins lines about the index itself
                    place = json.loads(line[line.index(" {") + 1 if " {" in line else line.index("{") :])
                    places.add((data[place["filename"].rpartition("/")[2]] + int(place["offset"]), int(place["length"])))
    return sorted(places)


class PackageWriter:
    """Write a package in one pass; ZIP64 fields are always used, so any size fits."""

    def __init__(self, out):
        self.out, self.at, self.members = out, 0, []

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def begin(self, name: str) -> None:
        self.members.append([name.encode(), self.at, 0, 0])
        # Sizes and checksum follow the data (flag 8); method 0 stores it as it is.
        self._put(struct.pack("<4s5H3I2H", b"PK\3\4", 45, 8, 0, 0, 0x21, 0, 0, 0, len(name), 0) + name.encode())

    def add(self, data: bytes) -> None:
        member = self.members[-1]
        member[2], member[3] = zlib.crc32(data, member[2]), member[3] + len(data)
        self._put(data)

    def end(self) -> None:
        _, _, crc, size = self.members[-1]
        self._put(struct.pack("<4sI2Q", b"PK\7\x08", crc, size, size))

    def close(self) -> None:
        start = self.at
        for name, offset, crc, size in self.members:
            extra = struct.pack("<2H3Q", 1, 24, size, size, offset)
            fixed = (b"PK\1\2", 45, 45, 8, 0, 0, 0x21, crc, IN_ZIP64, IN_ZIP64, len(name), len(extra), 0, 0, 0, 0, IN_ZIP64)
            self._put(struct.pack("<4s6H3I5H2I", *fixed) + name + extra)
        end, n = self.at, len(self.members)
        self._put(struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, n, n, end - start, start))
        self._put(struct.pack("<4sIQI", b"PK\6\7", 0, end, 1))
        self._put(struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, n, n, IN_ZIP64, IN_ZIP64, 0))


def stored_members(file) -> dict[str, tuple[int, int]]:
    """(offset, size) of the data of every member that a ZIP file stores uncompressed.

    ``file`` needs seek, read and size.  Reads only the end records, the
    central directory and each member's local header.  Raises ValueError where
    the file is no ZIP.
    """

    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record with the longest comment
    tail = read(tail_at, size - tail_at)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no ZIP end record")
    count, length, start = struct.unpack("<10xH2I", tail[at : at + 20])
    locator = read(tail_at + at - 20, 20) if tail_at + at >= 20 else b""
    if locator[:4] == b"PK\6\7":
        count, length, start = struct.unpack("<32x3Q", read(struct.unpack("<8xQ4x", locator)[0], 56))
    directory, found, at = read(start, length), {}, 0
    for _ in range(count):
        method, packed, plain, names, extras, comments, offset = struct.unpack("<10xH8x2I3H8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, width = struct.unpack("<2H", extra[:4])
            if kind == 1:  # holds just the fields that did not fit, in this order
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                plain = next(wide) if plain == IN_ZIP64 else plain
                packed = next(wide) if packed == IN_ZIP64 else packed
                offset = next(wide) if offset == IN_ZIP64 else offset
            extra = extra[4 + width :]
        if method == 0:
            local = struct.unpack("<26x2H", read(offset, 30))
            found[name] = (offset + 30 + sum(local), packed)
        at += 46 + names + extras + comments
    return found


def _write_packages(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again writes a file of its own; only files of finished tasks are named in the result.
        store, path = fs.FileSystem.from_uri(folder)
        path, index, out = f"{path}/{uuid.uuid4().hex}.wacz", [], None
        for batch in batches:
            for page_id, url, html, refers_to, same_as in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    out = store.open_output_stream(path)
                    package = PackageWriter(out)
                    package.begin(DATA)
                    start = package.at
                block = record_block(page_id, url, html.encode(), date, refers_to, same_as)
                index.append(index_line(url, date, package.at - start, len(block)))
                package.add(block)
        if out is not None:
            package.end()
            package.begin(INDEX)
            package.add("\n".join(sorted(index)).encode())
            package.end()
            package.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["file"])

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per page into packages below ``folder`` and return their paths (file).

    ``pages`` needs page_id, url and html; a null html is an empty payload.
    ``folder`` is a URI of storage that all executors share.  Of pages with
    equal payloads the one with the largest page_id is a response, the others
    are revisits that refer to it; pages that share this id, and those without
    an id, are responses.  All records carry the time of this call as their
    date.  An empty table writes nothing.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    code = F.sha1(F.encode("html", "UTF-8"))
    # Only payloads that several pages have take part in the join that finds the page to refer to.
    first = pages.groupBy(code.alias("code")).agg(F.max(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        pages.select("page_id", code.alias("code")).join(first, "code").where("page_id < first.page_id")
        .groupBy("page_id", "code").agg(F.max("first").alias("first"))
    )
    rows = pages.withColumn("own_code", code).join(
        revisits.toDF("own_id", "code", "first"), F.expr("page_id = own_id and own_code = code"), "left"
    )
    rows = rows.select("page_id", "url", "html", "first.page_id", "first.url").toDF("page_id", "url", "html", "refers_to", "same_as")
    return rows.mapInArrow(_write_packages(folder, date), "file string").checkpoint()


def _entry(file: str, at: int, length: int, fields: dict[str, str], payload: bytes) -> tuple:
    """One row of ENTRY."""
    number = lambda name: int(fields[name]) if name in fields else None
    kind = fields["warc-type"]
    if kind == "revisit":
        size, digest = number("payload-length"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), payload_digest(payload)
    return number("page"), size, digest, kind, number("refers-to-page"), file, at, length


def _read_packages(folder: str):
    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        names = [f.split()[0] for f in ENTRY.split(", ")]
        for batch in batches:
            for path in batch["file"].to_pylist():
                with store.open_input_file(path) as file:

                    def read(at: int, size: int) -> bytes:
                        file.seek(at)
                        return file.read(size)

                    places = record_places(stored_members(file), read)
                    rows = [_entry(path, at, length, *parse_record(read(at, length))) for at, length in places]
                if rows:
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return read_all


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record of the packages named in ``files`` (file): its page, payload, type and byte range.

    Records of other writers have no page_id, and their revisits no payload size.
    """
    return files.repartition(max(1, files.count())).mapInArrow(_read_packages(folder), ENTRY)


def archive_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and read every record back."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/archives-{uuid.uuid4().hex}"
    files = write_archives(spark.read.parquet(f"{source}/pages.parquet"), folder)
    return read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
