"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Skip the _SUCCESS marker file for writes whose completion this library tracks itself.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """A directory identified by a path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        root = self._hadoop_path(location)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._system.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self._system.exists(self._path(name)):
            return []
        entries = self._system.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last file, in sort order, that matches a glob pattern."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def has_rows(self, name: str) -> bool:
        """Return whether any Parquet file in a subdirectory has rows, reading only the footers."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        files = self._system.globStatus(self._path(f"{name}/*.parquet"))
        footers = (reader.readFooter(self._system.getConf(), file) for file in files)
        return any(
            block.getRowCount() for footer in footers for block in footer.getBlocks()
        )

    def create(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._path(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or subdirectory unless the target exists. Return whether it succeeded."""
        target = self._path(new_name)
        return not self._system.exists(target) and self._system.rename(
            self._path(name), target
        )

    def discard(self, name: str) -> None:
        """Recursively delete a path. Use only for paths the caller created and named in this run."""
        if not name:
            raise ValueError("only something inside the folder can be discarded")
        self._system.delete(self._path(name), True)

    def _path(self, name: str) -> JavaObject:
        return self._hadoop_path(self / name)
