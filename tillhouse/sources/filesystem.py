"""File and directory operations for any Hadoop-compatible file system."""

import copy
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, addressed by a local path or a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path, which may be a glob pattern."""
        matches = self._system.globStatus(self._path) or []
        return sum(
            self._system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def first_line(self) -> str:
        """Read the first line of a possibly compressed UTF-8 file, stripping the line ending and byte-order mark."""
        stream = self._system.open(self._path)
        try:
            codecs = self._java(
                "org.apache.hadoop.io.compress.CompressionCodecFactory"
            )(self._system.getConf())
            if codec := codecs.getCodec(self._path):
                stream = codec.createInputStream(stream)
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return (
                self._java("java.io.BufferedReader")(reader).readLine() or ""
            ).removeprefix("\ufeff")
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file. Fails if it exists."""
        self._system.create(self._path, False).close()

    def move_to(self, target: "Location") -> None:
        """Rename within one file system. An existing target is never overwritten."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _java(self, name: str) -> JavaClass:
        """Resolve a fully qualified Java class in one Py4J call instead of one per package."""
        return getattr(self._jvm, name)


def input_files(df: DataFrame, at_most: int) -> list[Location] | None:
    """Return the input files of ``df``, or None if there are more than ``at_most``."""
    if len(df._jdf.inputFiles()) > at_most:
        return None
    return [Location(df.sparkSession, unquote(uri)) for uri in df.inputFiles()]


class TemporaryFolder:
    """A new directory that is deleted recursively on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        if self._folder.exists():
            raise FileExistsError(path)
        self._folder.make_folder()
        self._folder._system.deleteOnExit(self._folder._path)
        self.path = self._folder.path

    def remove(self) -> None:
        self._folder._system.delete(self._folder._path, True)
        self._folder._system.cancelDeleteOnExit(self._folder._path)


class Journal:
    """A durable, append-only log of short entries that tracks completed work across job restarts.

    Each entry is encoded in the name of a numbered, empty file, so writes are atomic even on an
    object store. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder)

    def notes(self) -> list[str]:
        """Return all entries that have not been archived, oldest first."""
        return list(self.numbered_notes().values())

    def numbered_notes(self) -> dict[int, str]:
        name_parts = (
            name.partition("-") for name in self.folder.names() if name[0].isdigit()
        )
        return {int(seq_no): unquote(entry) for seq_no, _, entry in name_parts}

    def record(self, entry: str, seq_no: int | None = None) -> None:
        """Append an entry. Pass the next sequence number as ``seq_no`` to avoid a directory listing."""
        if seq_no is None:
            seq_no = max(self.numbered_notes(), default=-1) + 1
        self._file(seq_no, entry).touch()

    def shelve(self, seq_no: int, entry: str, subject: str) -> None:
        """Archive an entry under :meth:`shelf` to keep directory listings short. Never archive the latest entry."""
        self._file(seq_no, entry).move_to(self.shelf(subject)._file(seq_no, entry))

    def shelf(self, subject: str) -> "Journal":
        """Return the journal of archived entries for ``subject``."""
        archive = copy.copy(self)
        archive.folder = self.folder / "shelved" / f"on-{quote(subject, safe='')}"
        return archive

    def _file(self, seq_no: int, entry: str) -> Location:
        return self.folder / f"{seq_no:010d}-{quote(entry, safe='')}"
