"""Hadoop FileSystem wrapper for the file and directory operations that the DataFrame API does not cover."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> "Folder":
        """Return the subdirectory `name`, which need not exist."""
        return Folder(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, including scheme and authority, so it resolves the same on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def make(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        dir_path = self._hadoop_path(self.path)
        entries = (
            self._files.listStatus(dir_path) if self._files.exists(dir_path) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def highest_number(self) -> int:
        """Return the highest ten-digit prefix among the entry names, or 0 if there is none.

        The listing is fetched from the JVM as one string to avoid a Py4J round trip per entry.
        """
        dir_path = self._hadoop_path(self.path)
        jvm = self.spark._jvm
        if not self._files.exists(dir_path):
            return 0
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(dir_path)
        )
        listing = jvm.scala.runtime.ScalaRunTime.stringOf(paths)
        return max(map(int, re.findall(r"/([0-9]{10})[.a-z]*[,)]", listing)), default=0)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Use only on paths that the caller created in this run."""
        self._files.delete(self._hadoop_path(self.path, name), True)

    def read_text(self, name: str) -> str:
        """Return the content of a small text file."""
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self.path, f".{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self.path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._hadoop_path(path)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return path
