"""Metadata operations on any file system that Spark can access. File contents are never read or written here."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wraps the Hadoop file system for `path`, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Qualify a path with its scheme and authority, so that it resolves the same way on every machine."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under a folder that match a glob pattern."""
        matches = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        return sorted(status.getPath().toString() for status in matches)

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def claim(self, folder: str) -> "OwnFolder":
        """Create a folder, failing if it already exists. Only folders created this way can be removed."""
        path = self._path(folder)
        if self._fs.exists(path):
            raise FileExistsError(folder)
        self._fs.mkdirs(path)
        return OwnFolder(folder, self._fs, path)

    def claim_unique(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named folder inside `parent`."""
        return self.claim(f"{parent}/{prefix}-{uuid.uuid4().hex}")


class OwnFolder:
    """A handle to a folder created by this process."""

    def __init__(self, path: str, hadoop_fs: JavaObject, hadoop_path: JavaObject):
        self.path = path
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
