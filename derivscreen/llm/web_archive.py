"""Web archives packaged as ZIP files: written from pages, read back by ranges.

A package stores one archive of WARC records, each compressed on its own, and
an index that says where each record lies. Both members are stored as they
are, so a record is read by its range inside the package: from the end of
the file to the central directory, to the index, to the record. Nothing is
unpacked, and any number of tasks can share one package.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.session import run_folder
from derivscreen.sources.tables import read_table

RECORDS_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.json"
# A task starts a new package after so many records or bytes of them.
PACKAGE_RECORDS, PACKAGE_BYTES = 20_000, 1 << 30
# Records that one task reads as one range.
RANGE_RECORDS = 500
# Records of one reading task.
TASK_RECORDS = 5_000
# Payloads from this size on are written once; later equal ones refer to the first.
MIN_REVISIT_BYTES = 0


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def named_page(record: str | None) -> int | None:
    """The page that a record name stands for; null for pages without an id."""
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit with the response's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: {record_name(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    unpacked = zlib.decompress(data, wbits=31)
    head, _, rest = unpacked.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http_head, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    http = dict(line.split(": ", 1) for line in http_head.decode().split("\r\n")[1:])
    return warc, http, payload


class PackageWriter:
    """Writes records and their index into one ZIP package."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.path = path
        self._file = system.open_output_stream(path)
        self._zip = zipfile.ZipFile(self._file, "w", zipfile.ZIP_STORED)
        self._records = self._zip.open(RECORDS_MEMBER, "w", force_zip64=True)
        self._index: list[tuple[int, int]] = []
        self.size = 0

    def __len__(self) -> int:
        return len(self._index)

    def add(self, record: bytes) -> None:
        self._records.write(record)
        self._index.append((self.size, len(record)))
        self.size += len(record)

    def close(self) -> None:
        self._records.close()
        self._zip.writestr(INDEX_MEMBER, json.dumps(self._index))
        self._zip.close()
        self._file.close()


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of every stored member, from the central directory (ZIP64 where a field is full)."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):
        locator = tail.rfind(b"PK\x06\x07", 0, end)
        (end64,) = struct.unpack_from("<Q", tail, locator + 8)
        count, length, at = struct.unpack_from("<QQQ", file.read_at(56, end64), 32)
    directory = file.read_at(length, at)
    members, position = {}, 0
    for _ in range(count):
        method, packed, unpacked = struct.unpack_from("<H8xII", directory, position + 10)
        names, extras, comments = struct.unpack_from("<HHH", directory, position + 28)
        (header,) = struct.unpack_from("<I", directory, position + 42)
        name = directory[position + 46 : position + 46 + names].decode()
        extra, extra_end = position + 46 + names, position + 46 + names + extras
        while extra < extra_end:
            kind, n = struct.unpack_from("<HH", directory, extra)
            if kind == 1:
                # The 64-bit field holds, in this order, only what is full in the entry itself.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                unpacked = next(wide) if unpacked == 0xFFFFFFFF else unpacked
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra += 4 + n
        if method == 0:
            local_names, local_extras = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = (header + 30 + local_names + local_extras, packed)
        position = extra_end + comments
    return members


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)``; returns ``(path, records)`` of the packages.

    Payloads are the html in UTF-8, null as empty. Of equal payloads, the row
    with the smallest id is the response and the others revisit it, rows
    without an id too. A repeated row with the response's own id is a response
    as well, and so are equal payloads of which none has an id. Rows that share
    an id but not the payload are judged apart. Names are unique per attempt,
    and only packages of finished tasks are returned.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    large = pages.where(F.octet_length(html) >= min_revisit_bytes).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Only ids and digests are shuffled to find the revisits; pages without one keep their place.
    revisits = large.join(first, "digest").where("page_id > refers_to OR page_id IS NULL AND refers_to IS NOT NULL")
    revisits = revisits.select(F.col("page_id").alias("id"), F.col("digest").alias("equal"), "refers_to").distinct()
    same_row = F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("equal"))
    rows = pages.join(revisits, same_row, "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        done, package = [], None
        for batch in batches:
            for page_id, url, text, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if package is None:
                    package = PackageWriter(system, f"{root}/{uuid.uuid4().hex}.wacz")
                package.add(encode_record(page_id, url, (text or "").encode(), refers_to))
                if len(package) >= PACKAGE_RECORDS or package.size >= PACKAGE_BYTES:
                    package.close()
                    done.append(package)
                    package = None
        if package is not None:
            package.close()
            done.append(package)
        yield pa.RecordBatch.from_pydict(
            {"path": pa.array([p.path for p in done], pa.string()), "records": pa.array(map(len, done), pa.int64())}
        )

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages: its page, type, reference, payload (null for revisits), payload size and digest.

    A response's size and digest are computed from the payload read; a revisit states those of the payload it refers to.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with system.open_input_file(path) as file:
                    members = stored_members(file)
                    index_at, index_size = members[INDEX_MEMBER]
                    index = json.loads(file.read_at(index_size, index_at))
                ranges = [index[i : i + RANGE_RECORDS] for i in range(0, len(index), RANGE_RECORDS)]
                base = members[RECORDS_MEMBER][0]
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": pa.array([path] * len(ranges), pa.string()),
                        "at": pa.array([base + part[0][0] for part in ranges], pa.int64()),
                        "sizes": pa.array([[size for _, size in part] for part in ranges], pa.list_(pa.int64())),
                    }
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for part in batch.to_pylist():
                rows = []
                with system.open_input_file(part["path"]) as file:
                    data = io.BytesIO(file.read_at(sum(part["sizes"]), part["at"]))
                for size in part["sizes"]:
                    warc, http, payload = decode_record(data.read(size))
                    response = warc["WARC-Type"] == "response"
                    rows.append(
                        {
                            "page_id": named_page(warc["WARC-Record-ID"]),
                            "url": warc["WARC-Target-URI"],
                            "record_type": warc["WARC-Type"],
                            "refers_to": named_page(warc.get("WARC-Refers-To")),
                            "payload_bytes": len(payload) if response else int(http["Content-Length"]),
                            "payload_digest": payload_digest(payload)
                            if response
                            else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "payload": payload if response else None,
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)

    # Rows that name ranges are tiny, so tasks are counted by the records behind them and not by their bytes.
    n_packages, n_records = packages.agg(F.count("*"), F.coalesce(F.sum("records"), F.lit(0))).first()
    located = packages.repartition(n_packages // 8 + 1, "path").mapInArrow(locate, "path string, at long, sizes array<long>")
    return located.repartition(n_records // TASK_RECORDS + 1, "path", "at").mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
        "payload binary",
    )


RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page under the shared checkpoint folder and list the records read back."""
    folder = run_folder(spark, "web-archives")
    packages = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(packages, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
