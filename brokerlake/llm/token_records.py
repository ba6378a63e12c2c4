"""Read and write token ids as length-delimited binary records, with an offset index for random access.

A folder contains two files per shard, in ascending `doc_id` order, and a Parquet manifest. Integers are little-endian.

    <shard>.records   per document: u64 payload length, u32 length checksum, payload, u32 payload checksum
    payload           u8 non-null flag for doc_id, i64 doc_id, u8 bytes per token id (2 or 4), the token ids
    <shard>.index     per record: u64 byte offset, u64 token offset within the shard
    manifest          per shard: name, record count, token count, and total token count of all preceding shards

Checksums are CRC-32 values, masked by a rotation and an added constant so that data with embedded checksums cannot be
mistaken for a valid frame. The manifest is written last, so a folder without one is incomplete.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brokerlake.llm.batches import (
    rows_to_batches,
    batches_to_rows,
    chunk_rows_by_size,
    slice_batches,
)
from brokerlake.llm.files import (
    new_file,
    repartition_by_file,
    open_file,
    read_file,
    ensure_empty_folder,
)
from brokerlake.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from brokerlake.llm.workers import ship_package
from brokerlake.sources.folders import Folder

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<?qB")
_INDEX_ENTRY = struct.Struct("<QQ")
# The conventional constant added to a rotated CRC to mask it.
_MASK_DELTA = 0xA282EAD8

_SHARD_SCHEMA = pa.schema(
    {"shard": pa.string(), "records": pa.int64(), "tokens": pa.int64()}
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {"shard": pa.string(), "offset": pa.int64(), "start": pa.int64()}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

_MAX_OPEN_SHARDS = 64
_RANDOM_ACCESS_BUFFER_BYTES = 1 << 13


class CorruptRecordError(ValueError):
    """Raised when a shard's contents do not match its checksums, index or manifest."""


def write_token_records(
    docs: DataFrame, folder: str, encoder: TextEncoder, shard_bytes: int = 256 << 20
) -> None:
    """Tokenize each `text` and write it as one record to `folder`, which must be empty or new.

    Rows are range-partitioned by `doc_id` in a single shuffle, and each task streams its partition into shards of about
    `shard_bytes`. A null text is treated as empty, so its record contains only the end token. Null ids sort first, and
    rows with duplicate ids are all written, ordered by text hash. Empty input produces a manifest with no shards.
    """
    base_uri = ensure_empty_folder(docs.sparkSession, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunks = enumerate(
            chunk_rows_by_size(_serialize_documents(batches, encoder), shard_bytes)
        )
        shards = (
            _write_shard(base_uri, f"shard-{partition_id:07d}-{i:05d}", chunk)
            for i, chunk in chunks
        )
        return rows_to_batches(shards, _SHARD_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = sorted_texts.mapInArrow(write_shards, from_arrow_schema(_SHARD_SCHEMA))
    shards.withColumn(
        "start", F.zeroifnull(F.sum("tokens").over(preceding_shards))
    ).write.parquet(f"{base_uri}/manifest")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Each shard is streamed by one task. A checksum, offset or record count mismatch raises `CorruptRecordError`.
    """
    base_uri = Folder(spark, folder).address()

    def read_documents(shards: Iterable[tuple]) -> Iterator[tuple]:
        for shard, n_records, shard_start in shards:
            with open_file(f"{base_uri}/{shard}.records") as stream:
                for _, offset, start in _read_index_entries(
                    base_uri, shard, n_records, shard_start
                ):
                    if stream.tell() != offset:
                        raise CorruptRecordError(
                            f"{shard}: the index expects a record at byte {offset}."
                        )
                    yield _read_document(stream, shard, start)

    return _read_manifest(spark, base_uri).mapInArrow(
        lambda batches: rows_to_batches(
            read_documents(batches_to_rows(batches)), _DOCUMENT_SCHEMA
        ),
        from_arrow_schema(_DOCUMENT_SCHEMA),
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read the same rows as `read_token_records`, in a random order determined by `seed`.

    Only index entries are shuffled. Each task then seeks to its own records.
    """
    base_uri = Folder(spark, folder).address()

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                entry
                for shard in batches_to_rows(batches)
                for entry in _read_index_entries(base_uri, *shard)
            ),
            _INDEX_ENTRY_SCHEMA,
        )

    def read_documents(entries: Iterable[tuple]) -> Iterator[tuple]:
        get_stream = lru_cache(_MAX_OPEN_SHARDS)(
            lambda shard: open_file(
                f"{base_uri}/{shard}.records", _RANDOM_ACCESS_BUFFER_BYTES
            )
        )
        for shard, offset, start in entries:
            get_stream(shard).seek(offset)
            yield _read_document(get_stream(shard), shard, start)

    index = _read_manifest(spark, base_uri).mapInArrow(
        read_entries, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )
    return index.orderBy(F.xxhash64(F.lit(seed), "start"), "start").mapInArrow(
        lambda batches: rows_to_batches(
            read_documents(batches_to_rows(batches)), _DOCUMENT_SCHEMA
        ),
        from_arrow_schema(_DOCUMENT_SCHEMA),
    )


def _read_manifest(spark: SparkSession, base_uri: str) -> DataFrame:
    ship_package(spark)
    return repartition_by_file(
        spark.read.parquet(f"{base_uri}/manifest").select("shard", "records", "start")
    )


def _masked_crc(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _serialize_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[bytes, int]]:
    """Yield the serialized record and token count of each document."""
    for batch in slice_batches(batches, "text"):
        ids, offsets = encoder.encode(batch["text"])
        byte_widths = np.where(
            np.maximum.reduceat(ids, offsets[:-1]) < 1 << 16, 2, 4
        ).tolist()
        for doc_id, byte_width, (start, end) in zip(
            batch["doc_id"].to_pylist(), byte_widths, pairwise(offsets.tolist())
        ):
            header = _PAYLOAD_HEADER.pack(doc_id is not None, doc_id or 0, byte_width)
            payload = header + ids[start:end].astype(f"<u{byte_width}").tobytes()
            length = _LENGTH.pack(len(payload))
            yield b"".join(
                [length, _masked_crc(length), payload, _masked_crc(payload)]
            ), end - start


def _write_shard(
    base_uri: str, shard: str, documents: Iterable[tuple[bytes, int]]
) -> tuple[str, int, int]:
    offset = n_records = total_tokens = 0
    with new_file(f"{base_uri}/{shard}.records") as records_file, new_file(
        f"{base_uri}/{shard}.index"
    ) as index_file:
        for record, n_tokens in documents:
            index_file.write(_INDEX_ENTRY.pack(offset, total_tokens))
            records_file.write(record)
            offset, n_records, total_tokens = (
                offset + len(record),
                n_records + 1,
                total_tokens + n_tokens,
            )
    return shard, n_records, total_tokens


def _read_index_entries(
    base_uri: str, shard: str, n_records: int, shard_start: int
) -> Iterator[tuple[str, int, int]]:
    index = read_file(f"{base_uri}/{shard}.index")
    if len(index) != n_records * _INDEX_ENTRY.size:
        raise CorruptRecordError(
            f"{shard}: the index does not have the manifest's {n_records} entries."
        )
    return (
        (shard, offset, shard_start + token_offset)
        for offset, token_offset in _INDEX_ENTRY.iter_unpack(index)
    )


def _read_document(
    stream: BinaryIO, shard: str, start: int
) -> tuple[int | None, int, int, bytes]:
    (length,) = _LENGTH.unpack(_read_with_checksum(stream, _LENGTH.size, shard))
    payload = _read_with_checksum(stream, length, shard)
    has_id, doc_id, byte_width = _PAYLOAD_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{byte_width}", offset=_PAYLOAD_HEADER.size)
    return (
        doc_id if has_id else None,
        start,
        len(ids),
        ids.astype(TOKEN_ID_DTYPE).tobytes(),
    )


def _read_with_checksum(stream: BinaryIO, size: int, shard: str) -> bytes:
    content = stream.read(size)
    if stream.read(_CHECKSUM.size) != _masked_crc(content):
        raise CorruptRecordError(
            f"{shard}: wrong or missing checksum before byte {stream.tell()}."
        )
    return content
