"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from itertools import accumulate

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._class("fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self._hadoop_path.getName()

    def uri(self) -> str:
        """Return the fully qualified URI, which identifies the same location on every node."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of size and modification time, used to detect replaced or appended input."""
        return f"{self.size()} bytes at {self._fs.getFileStatus(self._hadoop_path).getModificationTime()}"

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid a Py4J call per entry.
        paths = self._class("fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._hadoop_path)
        )
        listing = (
            getattr(self.spark._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def create_temporary(self) -> None:
        """Create this directory and mark it for deletion on process exit. Does nothing if it already exists."""
        if not self.exists():
            self._fs.mkdirs(self._hadoop_path)
            self._fs.deleteOnExit(self._hadoop_path)

    def draft(self) -> Location:
        """Return a unique, hidden sibling path for staging new content."""
        return (
            Location(self.spark, self._hadoop_path.getParent().toString() or ".")
            / f".draft-{uuid.uuid4().hex}"
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file atomically."""
        staging_file = self.draft()
        stream = self._fs.create(staging_file._hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        staging_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file to ``target``, overwriting any existing file."""
        rename_enum = self._class("fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._class("fs.FileUtil").rename(
            self._fs, self._hadoop_path, target._hadoop_path, options
        )

    def publish(self, write_parts: Callable[[str], None]) -> None:
        """Call ``write_parts`` on a staging directory, then concatenate the part files into this file in numeric order."""
        staging_dir = self.draft()
        try:
            write_parts(staging_dir.path)
            parts = [
                staging_dir / name
                for name in sorted(staging_dir.names("part-"), key=_part_sort_key)
            ]
            merged_file = (
                parts[0]
                if len(parts) == 1
                else (staging_dir / "whole")._assemble(parts)
            )
            merged_file.move_to(self)
        finally:
            staging_dir.discard()

    def discard(self) -> None:
        """Recursively delete this path. Intended for files and directories created by this process."""
        self._fs.delete(self._hadoop_path, True)

    def _assemble(self, parts: Sequence[Location]) -> Location:
        """Concatenate ``parts`` into a new file at this path.

        On a mounted file system, a separate task copies each part to its offset. Other file systems allow
        only one writer per file, so the parts are streamed sequentially.
        """
        if self._fs.getUri().getScheme() == "file":
            target = self._mounted_path()
            offsets = [0, *accumulate(part.size() for part in parts)]
            with open(target, "xb") as file:
                file.truncate(offsets[-1])
            copy_args = [
                (part._mounted_path(), target, offset)
                for part, offset in zip(parts, offsets)
            ]
            self.spark.sparkContext.parallelize(copy_args, len(copy_args)).foreach(
                lambda args: _copy_at_offset(*args)
            )
            return self
        with closing(self._fs.create(self._hadoop_path, False)) as stream:
            for part in parts:
                with closing(self._fs.open(part._hadoop_path)) as source:
                    self._class("io.IOUtils").copyBytes(
                        source, stream, _COPY_BUFFER_BYTES
                    )
        return self

    def _mounted_path(self) -> str:
        return self._fs.makeQualified(self._hadoop_path).toUri().getPath()

    def _class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")


def _part_sort_key(name: str) -> tuple[int, int, str]:
    """Order part files by task number, then by file counter, even when a number exceeds its zero padding."""
    return int(name.split("-")[1]), len(name), name


def _copy_at_offset(source: str, target: str, offset: int) -> None:
    """Copy ``source`` into ``target`` at the byte ``offset``. Idempotent, so task retries are safe."""
    with open(source, "rb") as source_file, open(target, "r+b") as target_file:
        target_file.seek(offset)
        shutil.copyfileobj(source_file, target_file, _COPY_BUFFER_BYTES)
