"""WARC archives: writing pages, normalising whole-file gzip streams, and reading records back.

Archives lie in a folder that all executors share, given as a path or URI: local, HDFS, S3
(also s3a) or Azure (also wasb), with credentials where pyarrow looks for them. Every task writes files of its own, under new names, and returns what it wrote; files
of a task that was lost or repeated are never named in the result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.util import broadcast_if_small
from tidings.session import materialize

CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
END = b"\r\n\r\n"
RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def arrow_uri(folder: str) -> str:
    """The name by which pyarrow knows a folder that Spark names by one of Hadoop's own schemes."""
    folder = re.sub("^file:/+", "/", folder)
    folder = re.sub("^s3[an]://", "s3://", folder)
    azure = re.match(r"wasb(s?)://([^@/]+)@([^./]+)\.blob\.(.*)", folder)
    return "abfs{}://{}@{}.dfs.{}".format(*azure.groups()) if azure else folder


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(folder))


def _record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``response``; a revisit has the HTTP header alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http + payload if response is None else http
    fields = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if response is None else f"<urn:page:{response}>",
        "WARC-Profile": None if response is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode(errors="replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def inflated(file: BinaryIO) -> Iterator[bytes]:
    """The contents of a gzip file of one member or many, in pieces of bounded size."""
    inflate, data = zlib.decompressobj(GZIP), b""
    while data or (data := file.read(CHUNK)):
        piece = inflate.decompress(data, CHUNK)
        if inflate.eof:
            data, inflate = inflate.unused_data, zlib.decompressobj(GZIP)
        else:
            data = inflate.unconsumed_tail
        yield piece


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a WARC stream, each with the two line ends that close it."""
    held = bytearray()
    for piece in pieces:
        held += piece
        while (head := held.find(END)) >= 0:
            size = head + len(END) + int(_fields(held[:head])["content-length"]) + len(END)
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError(f"the last WARC record is cut off after {len(held)} bytes")


def _gzip_member(data: bytes) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return deflate.compress(data) + deflate.flush()


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files, each one gzip stream; returns their ``archive`` paths.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest page_id is a
    response and the others revisit it. A null html is an empty payload; a null url has no target.
    Rows that repeat a page_id are written each; a null page_id never is the one revisited.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    same = rows.filter(F.length("payload") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
    # Two short columns for each payload that occurs twice or more.
    copies = broadcast_if_small(materialize(same.filter("n > 1 and response is not null").select("digest", "response")))
    response = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    rows = rows.join(copies, "digest", "left").select("page_id", "url", "payload", response.alias("response"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        name = f"{path}/{uuid.uuid4().hex}.warc.gz"
        deflate, file = zlib.compressobj(1, zlib.DEFLATED, GZIP), None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None:
                    files.create_dir(path, recursive=True)
                    file = files.open_output_stream(name, compression=None)
                file.write(deflate.compress(_record(*row, date)))
        if file is not None:
            file.write(deflate.flush())
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    return materialize(rows.mapInArrow(write, "archive string"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` with every record as a gzip member of its own, and an offset index beside it.

    Each file is inflated once, as a stream. The index is a text file with a line for each record:
    offset and length of its member, record type and record id. Returns ``archive``, ``index`` and
    ``records``. A file that ends within a record raises an error.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        for batch in batches:
            done = []
            for source in batch["archive"].to_pylist():
                files.create_dir(path, recursive=True)
                name, lines, offset = f"{path}/{uuid.uuid4().hex}.warc.gz", [], 0
                from_files, source = _open(source)
                with from_files.open_input_stream(source, compression=None) as old, files.open_output_stream(name, compression=None) as new:
                    for record in split_records(inflated(old)):
                        member = _gzip_member(record)
                        new.write(member)
                        fields = _fields(record[: record.find(END)])
                        lines.append(f"{offset} {len(member)} {fields['warc-type']} {fields['warc-record-id']}\n")
                        offset += len(member)
                with files.open_output_stream(f"{name}.idx", compression=None) as index:
                    index.write("".join(lines).encode())
                done.append((name, f"{name}.idx", len(lines)))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done, strict=True), (pa.string(), pa.string(), pa.int64()), strict=True)], ["archive", "index", "records"])

    # A task for each file: an archive is many pages long.
    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return materialize(spread.mapInArrow(normalise, "archive string, index string, records long"))


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def read_record(member: bytes) -> dict:
    """The page that a gzip member holds; a revisit has no payload, but its digest and length."""
    record = zlib.decompress(member, GZIP)
    head = record.find(END)
    fields, block = _fields(record[:head]), record[head + len(END) : -len(END)]
    http = block.find(END)
    response = fields["warc-type"] == "response"
    return {
        "page_id": _page(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _page(fields.get("warc-refers-to")),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload_bytes": int(_fields(block[:http])["content-length"]),
        "payload": block[http + len(END) :] if response else None,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised ``archive`` files, found by the offsets in their ``index``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch["archive"].to_pylist(), batch["index"].to_pylist(), strict=True):
                files, archive = _open(archive)
                with files.open_input_stream(index, compression=None) as file:
                    members = [tuple(map(int, line.split()[:2])) for line in file.read().splitlines()]
                with files.open_input_file(archive) as file:
                    for start in range(0, len(members), 1000):
                        rows = []
                        for offset, length in members[start : start + 1000]:
                            file.seek(offset)
                            rows.append(read_record(file.read(length)))
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    spread = archives.select("archive", "index").repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary",
    )
