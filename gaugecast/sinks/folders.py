"""Folder utilities for any file system the session can access, via the Hadoop FileSystem API."""

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_GLOB_METACHARACTERS = re.compile(r"[][*?{}\\]")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so it is the same on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return a local path that Python can open, or None if the location needs the Hadoop client."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    file_system, path = _resolve_hadoop_path(
        spark, posixpath.join(_GLOB_METACHARACTERS.sub(r"\\\g<0>", folder), pattern)
    )
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )
    return sorted(
        "/".join(name.split("/")[-1 - pattern.count("/") :]) for name in matches
    )


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder in `parent`. Only that folder is deleted on application exit."""
    folder = posixpath.join(parent, f"gaugecast-{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(path):
        raise OSError(f"Could not make the folder {folder}")
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique folder in `parent`, and delete only that folder when the block exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


class ManagedFolders:
    """Tracks the folders a writer has created under a parent, so it deletes only its own."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent
        self._names: set[str] = set()

    def claim(self, name: str) -> str:
        """Register a folder that the writer is about to create, and return its path."""
        self._names.add(name)
        return posixpath.join(self._parent, name)

    def remove_all_but(self, retained: Collection[str]) -> None:
        """Delete managed folders except the `retained` paths (`name` or `name/subfolder`)."""
        retained = set(retained)
        retained_parents = set(map(posixpath.dirname, retained))
        for name in self._names - retained:
            if name in retained_parents:
                stale_paths = (
                    set(glob_paths(self._spark, self._parent, f"{name}/[^_]*"))
                    - retained
                )
            else:
                stale_paths = {name}
                self._names.remove(name)
            for relative_path in stale_paths:
                file_system, path = _resolve_hadoop_path(
                    self._spark, posixpath.join(self._parent, relative_path)
                )
                file_system.delete(path, True)
