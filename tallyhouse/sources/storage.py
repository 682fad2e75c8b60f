"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def absolute(self) -> Location:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return Location(self.spark, self._files.makeQualified(self._handle).toString())

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of a file, or the total size of a directory's contents."""
        return self._files.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return sorted directory entry names, excluding hidden ones that Spark's readers skip."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        """Publish the content atomically by renaming it to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, which streaming sources use to order files."""
        self._files.setTimes(self._handle, epoch_millis, -1)

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically so readers never see a partial write."""
        temp_path = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def new_child(self, prefix: str) -> OwnedDirectory:
        """Return a new, uniquely named subdirectory path."""
        return OwnedDirectory(self, prefix)

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedDirectory(Location):
    """A uniquely named directory owned by this run. Only owned directories may be deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._handle, True)
