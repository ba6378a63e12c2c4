"""Helpers for converting between Arrow record batches and NumPy arrays in bounded-size chunks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    binary_values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary_values, pa.ChunkedArray):
        binary_values = binary_values.combine_chunks()
    _, offset_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a byte matrix with one row per value."""
    return to_bytes_and_offsets(values)[0].reshape(len(values), -1)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of `values` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slice_bounds(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split rows into `(start, end)` ranges by `offsets`. A range exceeds `target_size` by less than its last row."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` in `column`, to bound downstream memory use."""
    for batch in batches:
        for start, end in iter_slice_bounds(
            to_bytes_and_offsets(batch[column])[1], SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def find_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the index of each group's first row in a table sorted by the integer columns `keys`."""
    key_values = np.stack([table[key].to_numpy() for key in keys])
    return np.flatnonzero(
        np.concatenate([[True], (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Realign batches sorted by `keys` to group boundaries, so that many small groups can be processed at once."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = find_group_starts(table, keys)[-1]
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def chunk_rows_by_size(
    rows: Iterable[tuple], target_bytes: int
) -> Iterator[Iterator[tuple]]:
    """Lazily split rows into consecutive chunks of about `target_bytes` each."""
    bytes_seen = 0

    def assign_chunk(row: tuple) -> int:
        nonlocal bytes_seen
        chunk_index = bytes_seen // target_bytes
        bytes_seen += sum(
            len(value) if isinstance(value, (bytes, str)) else 8 for value in row
        )
        return chunk_index

    return (chunk for _, chunk in groupby(rows, assign_chunk))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to record batches of about `SLICE_BYTES` each."""
    for chunk in chunk_rows_by_size(rows, SLICE_BYTES):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Convert record batches to row tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
