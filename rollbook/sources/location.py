"""Path abstraction for any file system Spark supports: local, HDFS or an object store."""

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def literal(self) -> str:
        """The URI with glob characters escaped, since Spark's readers expand them."""
        return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", self.uri)

    @property
    def absolute_path(self) -> str:
        """The absolute path within the file system, without scheme or host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    @property
    def file_system_uri(self) -> str:
        """The URI of the file system (scheme and host)."""
        return self._file_system.getUri().toString()

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.uri.rpartition("/")[0])

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching every name."""
        glob = self._java("org.apache.hadoop.fs.Path")(f"{self.literal}/{pattern}")
        matches = self._file_system.globStatus(glob)
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when Spark exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        temp_dir._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        temp_file = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def claim_number(self) -> int:
        """Allocate the next unique sequence number for this directory, starting at 1."""
        next_number = int(self.last_name("[0-9]*") or 0) + 1
        (self / f"{next_number:08d}").create(b"")
        return next_number

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
