"""Metadata operations on any file system that Spark can write to. This module never reads or writes table data."""

import re
import uuid
from contextlib import closing

from pyspark import SparkContext


class FileSystem:
    """Wrapper around the Hadoop file system for ``uri``: local disk, HDFS or an object store."""

    def __init__(self, context: SparkContext, uri: str):
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(uri).getFileSystem(context._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def glob(self, base_dir: str, pattern: str) -> list[str]:
        """Return the paths under ``base_dir`` that match ``pattern``."""
        escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", base_dir)
        matches = self._fs.globStatus(self._path(f"{escaped_dir}/{pattern}")) or ()
        return [status.getPath().toString() for status in matches]

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def move(self, source: str, target: str) -> None:
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")


class TemporaryFolder(FileSystem):
    """A temporary directory that is created under ``parent`` and deleted when the application exits."""

    def __init__(self, context: SparkContext, parent: str):
        super().__init__(context, parent)
        self._root = f"{parent.rstrip('/')}/hearthmart-{uuid.uuid4().hex}"
        self._children: set[str] = set()
        self.make_folder(self._root)
        self._fs.deleteOnExit(self._path(self._root))

    def new_child(self, prefix: str) -> str:
        """Return a unique, unused path inside the directory."""
        path = f"{self._root}/{prefix}-{uuid.uuid4().hex}"
        self._children.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete a path returned by ``new_child`` without waiting for exit. Any other path raises ``KeyError``."""
        self._children.remove(path)
        self._fs.delete(self._path(path), True)
