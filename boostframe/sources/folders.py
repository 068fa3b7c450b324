"""Small files and versioned directories on any Hadoop-compatible file system. This module never deletes data."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

VERSION_PREFIX = "version="


class MetadataFolder:
    """Driver-side access to a metadata directory; bulk data is always read and written by Spark tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        return (
            self._files.makeQualified(self._as_path(self.path)).toUri().toASCIIString()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def file_bytes(self, name: str) -> int:
        """Return the file size in bytes, or 0 for a directory."""
        status = self._files.getFileStatus(self._entry(name))
        return status.getLen() if status.isFile() else 0

    def claim(self, staging_dir: str, target_dir: str) -> bool:
        """Rename subdirectory `staging_dir` to `target_dir`. If it exists, leave both unchanged and return False."""
        if self.has(target_dir):
            return False
        self._rename(staging_dir, target_dir)
        # If a concurrent writer committed first, the rename nested the staging directory inside the target.
        nested_dir = f"{target_dir}/{staging_dir.rpartition('/')[2]}"
        if has_conflict := self.has(nested_dir):
            self._rename(nested_dir, staging_dir)
        return not has_conflict

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching the glob, or an empty list if the directory does not exist."""
        statuses = self._files.globStatus(self._entry(pattern))
        return sorted(status.getPath().getName() for status in statuses or [])

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def _rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._entry(source), self._entry(target)):
            raise OSError(f"cannot rename {source} to {target} in {self.path}")


class VersionStore:
    """Numbered versions of a model or table, stored in `version=<number>` directories under one path.

    Each write goes to its own hidden staging directory and is committed with a single rename. Readers never see a
    partial version, a failed write leaves the previous version in use, and when concurrent writers target the same
    version number, exactly one succeeds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = MetadataFolder(spark, path)
        self.path = self._root.path

    def folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version}"

    def exists(self, version: int) -> bool:
        return self._root.has(f"{VERSION_PREFIX}{version}")

    def numbers(self) -> list[int]:
        """Return all versions, ascending. Unlike `exists` and `publish` with a version, this lists the directory."""
        return sorted(
            int(name.removeprefix(VERSION_PREFIX))
            for name in self._root.names(f"{VERSION_PREFIX}*")
        )

    def latest(self) -> str:
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self.folder(versions[-1])

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def publish(
        self, write_fn: Callable[[str], object], version: int | None = None
    ) -> bool:
        """Call `write_fn` with a new staging path and commit it as `version`, by default the next available one.

        Returns False without committing if `version` already exists or a concurrent writer commits it first.
        """
        if version is not None and self.exists(version):
            return False
        staging_dir = f"_attempts/{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_dir}")
        if version is not None:
            return self._root.claim(staging_dir, f"{VERSION_PREFIX}{version}")
        while not self._root.claim(
            staging_dir, f"{VERSION_PREFIX}{self.next_number()}"
        ):
            continue
        return True
