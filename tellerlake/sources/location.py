"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

# Randomly named folders created by this run, tracked across moves. Nothing outside them is ever deleted.
_CREATED_THIS_RUN: set[str] = set()
# Folders created by this run that now contain files from an earlier run, and so are protected from deletion.
_FOLDERS_WITH_OLDER_FILES: set[str] = set()


def reported_path(url: str) -> str:
    """Normalize a file URL to the same path regardless of which Spark function reported it."""
    return unquote(url).replace(":///", ":/", 1)


def literally(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)


def combine_globs(patterns: Sequence[str]) -> str:
    """Combine fully qualified glob patterns into one, for readers that accept only a single path."""
    if len(patterns) == 1:
        return patterns[0]
    if len({urlsplit(pattern)[:2] for pattern in patterns}) > 1:
        raise ValueError("one pattern cannot span several file systems")
    common_prefix = os.path.commonprefix(patterns).rpartition("/")[0] + "/"
    return (
        common_prefix
        + "{"
        + ",".join(pattern.removeprefix(common_prefix) for pattern in patterns)
        + "}"
    )


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the session's Hadoop file systems."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0])

    @cached_property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def file_size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def make_folder(self) -> Location:
        self._files.mkdirs(self._path)
        return self

    def new_subfolder(self, prefix: str) -> Location:
        """Return a unique subfolder path for the caller to write to, and register it as owned by this run."""
        subfolder = self / f"{prefix}-{uuid.uuid4().hex}"
        _CREATED_THIS_RUN.add(subfolder.uri)
        return subfolder

    @property
    def _is_own(self) -> bool:
        is_from_this_run = (
            self.uri in _CREATED_THIS_RUN or self.parent.uri in _CREATED_THIS_RUN
        )
        return is_from_this_run and self.uri not in _FOLDERS_WITH_OLDER_FILES

    def remove_if_own(self) -> bool:
        """Delete the folder if this run owns it, and return whether it was deleted."""
        removed = self._is_own and self._files.delete(self._path, True)
        _CREATED_THIS_RUN.discard(self.uri)
        return removed

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subfolder and delete it when the `with` block exits."""
        subfolder = self.new_subfolder(prefix).make_folder()
        try:
            yield subfolder
        finally:
            subfolder.remove_if_own()

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []

    def children(self, pattern: str) -> list[Location]:
        """List the files and folders under this one that match a glob pattern, which may span several levels."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return [self / "/".join(path.split("/")[-depth:]) for path in paths]

    def partitions(self, column: str) -> dict[str, Location]:
        """Return the `<column>=<value>` partition paths, keyed by partition value."""
        return {
            child.name.removeprefix(f"{column}="): child
            for child in self.children(f"{column}=*")
        }

    def count_partitions(self, column: str) -> int:
        """Count the partitions without the per-entry JVM calls that `partitions` makes."""
        return len(self._matches(f"{column}=*"))

    def move_to(self, target: Location) -> None:
        """Rename atomically, so that readers of `target` never see partial data. Never overwrites."""
        self._files.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")
        if self._is_own:
            _CREATED_THIS_RUN.add(target.uri)
        _CREATED_THIS_RUN.discard(self.uri)

    def take_over(self, source_dir: Location, relative_paths: Sequence[str]) -> None:
        """Move files from `source_dir` to the same relative paths in this folder, skipping any that already exist."""
        if relative_paths and not source_dir._is_own:
            _FOLDERS_WITH_OLDER_FILES.add(self.uri)
        for relative_path in relative_paths:
            if not (target := self / relative_path).exists():
                (source_dir / relative_path).move_to(target)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
