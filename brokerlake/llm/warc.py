"""Write pages as WARC files, and scan possibly corrupt WARC files for valid records."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brokerlake.llm.batches import (
    rows_to_batches,
    batches_to_rows,
    chunk_rows_by_size,
    slice_batches,
)
from brokerlake.llm.files import new_file, ensure_empty_folder
from brokerlake.llm.workers import ship_package
from brokerlake.sources.folders import Folder
from brokerlake.sources.scratch import materialize

_CATALOG_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 3
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 22
_HEADER_FIELD_PATTERN = re.compile(rb"^([\w-]+):[ \t]*(.*?)\r$", re.MULTILINE)


class Span(NamedTuple):
    """A byte range of a file: one valid record if `is_sound`, otherwise the corrupt data between valid records."""

    offset: int
    length: int
    is_sound: bool
    record_id: str | None = None
    url: str | None = None


def write_warc(
    pages: DataFrame, folder: str, fetched_at: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write each (`page_id`, `url`, `html`) row as a gzipped response record to `folder`, which must be empty or new.

    Each task streams its partition into files of about `file_bytes`, so there is no shuffle. Returns each page's
    `file`, `offset` and `length`. A null URL becomes `about:blank` and null html becomes an empty body. Rows are not
    deduplicated. Empty input produces no files.
    """
    ship_package(pages.sparkSession)
    base_uri = ensure_empty_folder(pages.sparkSession, folder)
    warc_date = fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_files(rows: Iterable[tuple]) -> Iterator[tuple]:
        records = (
            (page_id, _build_response_record(page_id, url, html, warc_date))
            for page_id, url, html in rows
        )
        for file_index, chunk in enumerate(chunk_rows_by_size(records, file_bytes)):
            file_name = (
                f"pages-{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
            )
            offset = 0
            with new_file(f"{base_uri}/{file_name}") as stream:
                for page_id, record in chunk:
                    stream.write(record)
                    yield page_id, file_name, offset, len(record)
                    offset += len(record)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            write_files(batches_to_rows(slice_batches(batches, "html"))),
            _CATALOG_SCHEMA,
        )

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return materialize(
        rows.mapInArrow(write_partition, from_arrow_schema(_CATALOG_SCHEMA))
    )


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the non-empty `.warc` and `.warc.gz` files under `folder` as `address` (URI) and `file` (relative path)."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    prefix_length = len(Folder(spark, folder).address()) + 1
    return reader.load(folder).select(
        F.col("path").alias("address"),
        F.substr("path", F.lit(prefix_length + 1)).alias("file"),
    )


def scan_spans(stream: BinaryIO, is_gzipped: bool) -> Iterator[Span]:
    """Split an entire file into spans, resuming at the next valid record after any corrupt data.

    A record is valid if its framing matches its header and it passes its gzip checksum and block digest, where present.
    A gzipped file must have one member per record, as the WARC standard recommends.
    """
    file_size = stream.seek(0, 2)
    offset = 0
    last_valid_end = 0
    while offset < file_size:
        stream.seek(offset)
        content = (
            _read_gzip_member(stream)
            if is_gzipped
            else _read_plain_record(stream, file_size - offset)
        )
        if not (fields := _parse_fields_if_valid(content)):
            offset = _find_marker(
                stream, _GZIP_START if is_gzipped else _RECORD_START, offset + 1
            )
            continue
        end = stream.tell()
        if last_valid_end < offset:
            yield Span(last_valid_end, offset - last_valid_end, False)
        yield Span(
            offset,
            end - offset,
            True,
            fields.get("warc-record-id"),
            fields.get("warc-target-uri"),
        )
        offset = last_valid_end = end
    if last_valid_end < file_size:
        yield Span(last_valid_end, file_size - last_valid_end, False)


def _build_response_record(
    page_id: int | None, url: str | None, html: str | None, warc_date: str
) -> bytes:
    body = (html or "").encode()
    block = _HTTP_HEADER % len(body) + body
    target_uri = quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")
    digest = hashlib.sha256(block).hexdigest()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: response\r\n"
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {warc_date} {digest}')}>\r\n"
        f"WARC-Date: {warc_date}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0)


def _read_gzip_member(stream: BinaryIO) -> bytes:
    """Decompress the gzip member at the current position and seek to its end. Return empty bytes if it is corrupt."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    try:
        while not decompressor.eof and (chunk := stream.read(_CHUNK_BYTES)):
            parts.append(decompressor.decompress(chunk))
    except zlib.error:
        return b""
    stream.seek(-len(decompressor.unused_data), 1)
    return b"".join(parts) if decompressor.eof else b""


def _read_plain_record(stream: BinaryIO, remaining_bytes: int) -> bytes:
    """Read the uncompressed record at the current position, using the Content-Length in its header."""
    header = bytearray(stream.read(len(_RECORD_START)))
    while header.startswith(_RECORD_START) and not header.endswith(_BLANK_LINE):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            return b""
        header += line
    length = _parse_content_length(_fields(header))
    return (
        bytes(header) + stream.read(length + len(_BLANK_LINE))
        if 0 <= length < remaining_bytes
        else b""
    )


def _fields(header: bytes) -> dict[str, str]:
    return {
        name.decode().lower(): value.decode(errors="replace")
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }


def _parse_content_length(fields: dict[str, str]) -> int:
    raw_length = fields.get("content-length", "").strip()
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else -1


def _parse_fields_if_valid(record: bytes) -> dict[str, str] | None:
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _fields(header + b"\r\n")
    block = rest.removesuffix(_BLANK_LINE)
    if not (
        header.startswith(_RECORD_START)
        and rest.endswith(_BLANK_LINE)
        and len(block) == _parse_content_length(fields)
    ):
        return None
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest != digest.hex() and expected_digest.rstrip(
            "="
        ) != base64.b32encode(digest).decode().lower().rstrip("="):
            return None
    return fields


def _find_marker(stream: BinaryIO, marker: bytes, offset: int) -> int:
    """Return the first position of `marker` at or after `offset`, or a position at or past EOF if it is not found."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_CHUNK_BYTES + len(marker))
        if (index := chunk.find(marker)) >= 0:
            return offset + index
        if len(chunk) <= _CHUNK_BYTES:
            return offset + len(chunk)
        offset += _CHUNK_BYTES
