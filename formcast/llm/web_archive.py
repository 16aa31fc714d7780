"""Web archives packed in ZIP files: written, and read back by byte range.

A package holds WARC files of separately compressed records, stored as they are, and an index
of each record's offset and length. A reader parses the ZIP directory (also ZIP64) at the end
of the package to locate the stored members, takes the records' places from the index, and
reads only those bytes; nothing is extracted.

Of records with equal payloads the one with the smallest page_id holds the payload; the others
refer to it. A null payload is an empty one. A row without a page_id is written, and is never
one that others refer to unless all equal ones lack an id. Repeated rows are written each.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from formcast.llm.store import stored
from formcast.session import run_dir
from formcast.sources.tables import read_table

PACKAGE_BYTES = 64 << 20
RANGE_BYTES = 8 << 20
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that leaves out the payload it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": "2000-01-01T00:00:00Z",
              "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{digest}",
              "X-Page-ID": "" if page_id is None else page_id}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "X-Refers-To-Page-ID": refers_to}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record, its payload's length as sent, and the payload if it has one."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sent = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return fields | {"payload": payload, "payload_bytes": int(sent["Content-Length"])}


@dataclass
class Member:
    """A stored member of a ZIP file: where its bytes begin, and how many there are."""

    start: int
    size: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace values of all ones by those in the ZIP64 extra field, in order."""
    while len(extra) >= 4:
        kind, size = struct.unpack("<HH", extra[:4])
        if kind == 1:
            wide = iter(struct.unpack(f"<{size // 8}Q", extra[4:4 + size // 8 * 8]))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        extra = extra[4 + size:]
    return values


def stored_members(file: pa.NativeFile) -> dict[str, Member]:
    """Locate the uncompressed members of a ZIP file from its central directory."""
    end = file.size()
    tail_at = max(0, end - 65_577)
    tail = file.read_at(end - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory")
    size, start = struct.unpack("<II", tail[at + 12:at + 20])
    # The wide directory's locator has 20 bytes and stands right before the end record.
    locator = tail[max(0, at - 20):at]
    if locator.startswith(b"PK\x06\x07"):
        wide_at, = struct.unpack("<Q", locator[8:16])
        size, start = struct.unpack("<QQ", file.read_at(56, wide_at)[40:56])
    directory, out = file.read_at(size, start), {}
    while directory:
        method, = struct.unpack("<H", directory[10:12])
        packed, plain, name, extra, note = struct.unpack("<IIHHH", directory[20:34])
        offset, = struct.unpack("<I", directory[42:46])
        plain, packed, offset = _wide(directory[46 + name:46 + name + extra], [plain, packed, offset])
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, offset + 26))
            out[directory[46:46 + name].decode()] = Member(offset + 30 + own_name + own_extra, packed)
        directory = directory[46 + name + extra + note:]
    return out


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write records into packages in ``folder``; returns the path of each package.

    ``pages`` has ``page_id``, ``url``, ``payload`` (binary), ``digest`` and ``refers_to``. A retried
    task writes new files, so only the returned paths are complete.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(0, batch.num_rows, 64) for row in batch.slice(k, 64).to_pylist())
        row = next(rows, None)
        while row:
            system, place = _open(f"{folder}/{uuid.uuid4().hex}.wacz")
            system.create_dir(place.rpartition("/")[0], recursive=True)
            places, at = [], 0
            with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w") as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row and at < PACKAGE_BYTES:
                        packer = zlib.compressobj(6, wbits=31)
                        data = packer.compress(warc_record(**row)) + packer.flush()
                        member.write(data)
                        places.append({"offset": at, "length": len(data)})
                        at, row = at + len(data), next(rows, None)
                with package.open(INDEX, "w", force_zip64=True) as member:
                    member.write("\n".join(map(json.dumps, places)).encode())
            yield pa.record_batch({"package": pa.array([f"{folder}/{place.rpartition('/')[2]}"])})

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(pack, "package string")


def read_packages(packages: DataFrame) -> DataFrame:
    """Read the records of each ``package``: one task lists them, others read ranges of them.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    A payload that does not match its digest fails the job.
    """
    def plan(batches):
        for batch in batches:
            for package in batch.column("package").to_pylist():
                system, place = _open(package)
                with system.open_input_file(place) as file:
                    members = stored_members(file)
                    index, records = members[INDEX], members[RECORDS]
                    rows = [json.loads(x) for x in file.read_at(index.size, index.start).split(b"\n") if x]
                ranges: list[list[int]] = []
                for row in rows:
                    if not ranges or sum(ranges[-1]) >= RANGE_BYTES:
                        ranges.append([])
                    ranges[-1].append(row["length"])
                start = records.start
                for lengths in ranges:
                    yield pa.record_batch({"package": pa.array([package]), "start": pa.array([start]),
                                           "lengths": pa.array([lengths], pa.list_(pa.int64()))})
                    start += sum(lengths)

    def read(batches):
        for batch in batches:
            for part in batch.to_pylist():
                system, place = _open(part["package"])
                with system.open_input_file(place) as file:
                    data, at, out = file.read_at(sum(part["lengths"]), part["start"]), 0, []
                for length in part["lengths"]:
                    record = parse_record(zlib.decompress(data[at:at + length], wbits=31))
                    at += length
                    digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
                    if record["WARC-Type"] == "response" and payload_digest(record["payload"]) != digest:
                        raise ValueError(f"damaged record in {part['package']}")
                    ids = (record["X-Page-ID"], record.get("X-Refers-To-Page-ID", ""))
                    out.append((*(int(x) if x else None for x in ids), record["payload_bytes"], digest,
                                record["WARC-Type"]))
                page, refers, size, digest, kind = zip(*out)
                yield pa.record_batch({
                    "page_id": pa.array(page, pa.int64()), "payload_bytes": pa.array(size, pa.int64()),
                    "payload_digest": pa.array(digest), "record_type": pa.array(kind),
                    "refers_to": pa.array(refers, pa.int64())})

    ranges = packages.mapInArrow(plan, "package string, start bigint, lengths array<bigint>")
    return ranges.repartition("package", "start").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pack the ``html`` of ``pages`` and return the written packages.

    Payloads of ``least_bytes`` or more are written once; pages with an equal one refer to it.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    first = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("sha1")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    later = (pages.select("page_id", "sha1").join(first, "sha1").where("page_id > first")
             .select("page_id", "sha1", F.col("first").alias("refers_to")).distinct())

    def digest(batches):
        for batch in batches:
            codes = [base64.b32encode(bytes.fromhex(x)).decode() for x in batch.column("sha1").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.string())],
                                             names=[*batch.schema.names, "digest"])

    rows = pages.join(later, ["page_id", "sha1"], "left")
    rows = rows.mapInArrow(digest, rows.limit(0).withColumn("digest", F.lit("")).schema)
    return stored(write_packages(rows, run_dir(pages.sparkSession, "web-archive")), "web-archive-list")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the packages back and return what each record says."""
    return read_packages(archive_pages(read_table(spark, data_dir, "pages")))
