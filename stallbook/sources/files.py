"""Minimal file operations for any file system Spark supports. None of them delete data."""

import json
import uuid
from datetime import UTC, date, datetime
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. No part of this write became visible, so the job is safe to retry."""


def new_run_id() -> str:
    """Generate a unique run ID. The timestamp prefix is only there to make directories easier to browse."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def format_partition_date(day: date | None) -> str:
    """Format a date as a partition value."""
    return str(day or NULL_PARTITION)


def parse_partition_date(name: str) -> date | None:
    """Parse the date from a partition name such as `2026-04-01` or `dt=2026-04-01`."""
    value = name.rpartition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)


class Folder:
    """A directory on a Hadoop-compatible file system. Names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(location).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, in sorted order."""
        return [self._name(status) for status in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last relative path matching a glob pattern, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._name(matches[-1]) if matches else None

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob pattern."""
        return len(self._matches(pattern))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._child(name))

    def make_folder(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class StateFile:
    """A small versioned JSON document. Each revision is a new numbered file, committed with a single rename.

    `content` is loaded at construction. Saving fails if another writer has committed since.
    """

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder = folder
        self._name = name
        latest_file = folder.find_last(f"{name}/*.json")
        self.revision = int(PurePosixPath(latest_file).stem) if latest_file else 0
        self.content = json.loads(folder.read_text(latest_file)) if latest_file else {}

    def save(self, content: dict) -> None:
        """Commit `content` as the next revision."""
        temp_file = f"{self._name}/{new_run_id()}.draft"
        self._folder.write_text(
            temp_file, json.dumps(content, indent=1, sort_keys=True)
        )
        try:
            self._folder.rename(
                temp_file, f"{self._name}/{self.revision + 1:010d}.json"
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._folder.path} was changed by another job"
            ) from error
        self.revision += 1
        self.content = content
