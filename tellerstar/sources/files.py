"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, context: SparkContext, path: str):
        hadoop_path = context._jvm.org.apache.hadoop.fs.Path
        self._fs = hadoop_path(path).getFileSystem(context._jsc.hadoopConfiguration())
        self._folder = hadoop_path(self._fs.makeQualified(hadoop_path(path)).toString())
        self._context = context
        self.path = path.rstrip("/")

    @property
    def uri(self) -> str:
        """The directory's URI, in the format Spark uses for input file paths."""
        return self._folder.toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._folder)

    def is_file(self) -> bool:
        return self._fs.isFile(self._folder)

    def has(self, name: str) -> bool:
        """Check whether the directory contains a file or subdirectory with this name."""
        return self._fs.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern."""
        return len(self._glob(pattern))

    def find(self, pattern: str) -> list[str]:
        """Recursively find entries whose names match a glob pattern and return their relative paths."""
        relative_paths, depth = [], 0
        while self.count("*/" * depth + "*"):
            matches = (
                match.getPath().toString()
                for match in self._glob("*/" * depth + pattern)
            )
            relative_paths += [
                "/".join(path.split("/")[-depth - 1 :]) for path in matches
            ]
            depth += 1
        return relative_paths

    def change_extensions(self, old_extension: str, new_extension: str) -> None:
        """Rename the directory's files ending in ``old_extension`` to end in ``new_extension``."""
        for match in self._glob(f"*{old_extension}"):
            self._rename(
                match.getPath(),
                self._child(
                    match.getPath().getName().removesuffix(old_extension)
                    + new_extension
                ),
            )

    @contextmanager
    def replacement(self) -> Iterator[Folder]:
        """Yield a temporary output directory that replaces this one if the block succeeds.

        Existing content is moved to a sibling ``_replaced`` directory for a retention policy to remove.
        """
        parent = self._folder.getParent()
        name = f"{self._folder.getName()}-{uuid.uuid4().hex}"
        temp_folder = Folder(self._context, f"{parent.toString()}/_{name}")
        yield temp_folder
        if self.exists():
            self._fs.mkdirs(parent.suffix("/_replaced"))
            self._rename(self._folder, parent.suffix(f"/_replaced/{name}"))
        self._rename(temp_folder._folder, self._folder)

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion when the application exits."""
        self._create_new()
        self._fs.deleteOnExit(self._folder)

    @contextmanager
    def created_for_a_while(self) -> Iterator[Folder]:
        """Create this directory, which must not exist, and delete it when the block exits."""
        self._create_new()
        try:
            yield self
        finally:
            self._fs.delete(self._folder, True)

    def _create_new(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._folder)

    def _glob(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._child(pattern)) or []

    def _rename(self, source, target) -> None:
        if not self._fs.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )

    def _child(self, name: str):
        return self._folder.suffix(f"/{name}")


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List ``(path, length, modificationTime)`` for the data files under ``paths`` without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.select("path", "length", "modificationTime")


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or rewritten."""
    files = list_files(spark, paths)
    count, digest = files.agg(F.count("*"), bit_xor(xxhash64(*files.columns))).first()
    return f"{count}:{digest}"
