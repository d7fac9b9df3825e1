"""Small-file I/O on any file system that Spark is configured to access."""

from __future__ import annotations

import re
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the default file system."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the entries that match a glob pattern."""
        entries = self._files.globStatus(self._child(pattern)) or ()
        return [entry.getPath().getName() for entry in entries]

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_pending-{uuid4().hex}")
        target = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self, prefix: str, temporary: bool = False) -> str:
        """Create a uniquely named subfolder, deleted on Spark shutdown if ``temporary``."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._child(name))
        if temporary:
            self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def replace_suffix(self, old: str, new: str) -> None:
        """Rename the part files written by Spark so their extension matches their format."""
        for name in self.names(f"part-*{old}"):
            if not self._files.rename(
                self._child(name), self._child(name.removesuffix(old) + new)
            ):
                raise OSError(f"cannot rename {self.path}/{name}")

    def delete(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        path = self._hadoop_path(self.path)
        self._files.cancelDeleteOnExit(path)
        self._files.delete(path, True)


class DetachedFolder:
    """A folder at a fully qualified path, usable without a Spark session, e.g. in a data source.

    Supports the same file systems as Arrow: mounted disks, HDFS, S3, GCS and Azure.
    """

    def __init__(self, path: str) -> None:
        uri = quote(re.sub(r"\As3a:", "s3:", path), safe="/:@")
        self._files, self._path = FileSystem.from_uri(uri)

    def create(self, name: str, content: str) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = f"{self._path}/_pending-{uuid4().hex}"
        target = f"{self._path}/{name}"
        self._files.create_dir(self._path)
        with self._files.open_output_stream(temp_path) as stream:
            stream.write(content.encode())
        if self._files.get_file_info(target).type != FileType.NotFound:
            raise FileExistsError(target)
        self._files.move(temp_path, target)
