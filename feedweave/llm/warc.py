"""Zstandard-compressed WARC archives: writer and reader.

An archive starts with a skippable frame that holds the compression dictionary, then has one
frame per record, so any record can be decoded on its own from its offset.  The reader loads
the dictionary, decodes frame by frame, and checks each record's headers, length and digest.

Pages with equal payloads are stored once: the page with the smallest id is the ``response``,
the others are ``revisit`` records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.llm.storage import create, open_file, stored, tasks
from feedweave.session import new_work_dir

#: Magic number of the skippable frame that carries a dictionary in .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
#: Dictionary size, and the bytes of the first records that it is trained on.
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 4 << 20
#: Crawl time written to records whose source table has none.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_CHUNK = 1 << 20
_END = b"\r\n\r\n"
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, with the payload's length, but no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {UNKNOWN_DATE}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        headers.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if revisit:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: <{_ID}{refers_to}>")
    return "\r\n".join(headers).encode() + _END + block + _END


def write_archive(records: Iterator[bytes], out) -> None:
    """Write records to the binary stream ``out``, each as a frame of its own."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= TRAINING_BYTES:
            break
    dictionary = None
    if len(first) >= 8 and size >= 8 * DICTIONARY_BYTES:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    content = dictionary.as_bytes() if dictionary else b""
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for r in first:
        out.write(compressor.compress(r))
    first.clear()
    for r in records:
        out.write(compressor.compress(r))


def frames(source) -> Iterator[bytes]:
    """The decoded frames of an archive, one after the other; damaged archives raise ``ValueError``."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("archive does not start with a dictionary frame")
    content = source.read(size)
    if content[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):
        content = zstandard.ZstdDecompressor().decompress(content)
    dictionary = zstandard.ZstdCompressionDict(content) if content else None
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    pending = source.read(_CHUNK)
    while pending:
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(pending))
            if frame.eof:
                pending = frame.unused_data or source.read(_CHUNK)
                break
            pending = source.read(_CHUNK)
            if not pending:
                raise ValueError("archive ends inside a frame")
        yield b"".join(parts)


def _fields(block: bytes) -> tuple[str, dict[str, str]]:
    lines = block.decode().split("\r\n")
    return lines[0], {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines[1:])}


def _page(reference: str) -> int | None:
    number = re.fullmatch(f"<{_ID}(-?[0-9]*)>", reference)
    if not number:
        raise ValueError(f"unknown record id {reference}")
    return int(number[1]) if number[1] else None


def parse_record(data: bytes) -> dict:
    """Fields of a record; one whose headers, lengths or digest do not agree raises ``ValueError``."""
    head, _, rest = data.partition(_END)
    version, fields = _fields(head)
    if not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:40]}")
    kind, length = fields["warc-type"], int(fields["content-length"])
    if len(rest) != length + len(_END) or not rest.endswith(_END):
        raise ValueError(f"record {fields['warc-record-id']} is not of its stated length")
    http, _, payload = rest[:length].partition(_END)
    payload_bytes = int(_fields(http)[1]["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != payload_bytes or payload_digest(payload) != digest):
        raise ValueError(f"payload of record {fields['warc-record-id']} does not match its headers")
    return {
        "page_id": _page(fields["warc-record-id"]),
        "payload_bytes": payload_bytes,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": _page(fields["warc-refers-to"]) if kind == "revisit" else None,
        "url": fields.get("warc-target-uri"),
        "payload": payload if kind == "response" else None,
    }


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` to archives in ``folder``; returns their paths.

    Payloads of at least ``least_bytes`` are stored once each.  A null html is an empty payload.
    Each task writes archives under names of its own, and only those of tasks that finished
    are listed, so a task that is run again leaves no record twice.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.when(F.length("payload") >= least_bytes, F.sha1("payload"))
    )
    repeated = (
        keyed.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = keyed.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for page_id, url, body, refers_to in zip(*batch.columns):
                    yield record(page_id.as_py(), url.as_py(), body.as_py(), refers_to.as_py())

        source = records()
        first = next(source, None)
        if first is None:
            return
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        with create(path) as out:
            write_archive(_chain(first, source), out)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(rows.mapInArrow(write, "path string"), "warc-files")


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_warc(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives that column ``path`` names, an archive per task at a time."""
    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
        + (", payload binary" if payloads else "")
    )
    types = pa.schema(
        [
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
        ]
        + ([("payload", pa.binary())] if payloads else [])
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_file(path) as source:
                    for frame in frames(source):
                        row = parse_record(frame)
                        rows.append(row)
                        size += len(frame) if payloads else 300
                        if size > 16 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, types)

    return paths.select("path").repartition(tasks(paths), "path").mapInArrow(read, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in shared storage and list the records read back from them."""
    folder = new_work_dir(pages.sparkSession, "warc")
    return read_warc(write_warc(pages, folder), payloads=False).drop("url")
