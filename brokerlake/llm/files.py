"""Helpers for reading and writing custom-format files from tasks, on storage shared by all executors.

Tasks access the storage through Arrow file systems: a mounted path, `file://`, `hdfs://`, `s3://`, `gs://` or `abfs://`.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from brokerlake.sources.folders import Folder

_BUFFER_BYTES = 1 << 20


def ensure_empty_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if needed and return its fully qualified URI. A non-empty folder raises and is never cleared."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    folder.make()
    return folder.address()


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition to as many partitions as files, since Spark sizes partitions by the small rows, not the large files."""
    return files_df.repartition(max(files_df.count(), 1))


def open_file(address: str, buffer_bytes: int = _BUFFER_BYTES) -> BinaryIO:
    """Open a file for buffered, seekable reading."""
    filesystem, path = _resolve_filesystem(address)
    return io.BufferedReader(filesystem.open_input_file(path), buffer_bytes)


def read_file(address: str) -> bytes:
    """Read a whole file into memory. Intended for files of bounded size."""
    filesystem, path = _resolve_filesystem(address)
    with filesystem.open_input_file(path) as file:
        return file.read()


@contextmanager
def new_file(address: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to `address` on success.

    A task that fails mid-write leaves no partial output visible to readers, and its retry starts from scratch.
    """
    filesystem, path = _resolve_filesystem(address)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded, possibly `s3a` or `s3n`) to an Arrow file system and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", address), safe="/:@")
    )
