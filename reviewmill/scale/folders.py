"""Directory operations on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

# Directories created by this run. Nothing outside them is ever deleted.
_created_in_this_run: set[str] = set()


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def child(self, name: str) -> Folder:
        """Return the subdirectory with the given name."""
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def claim(self) -> None:
        """Register the directory as owned by this run if it does not exist yet."""
        if not self._files.exists(self._location):
            _created_in_this_run.add(self.path)

    def is_own(self) -> bool:
        """Return whether this run owns the directory."""
        return self.path in _created_in_this_run

    def remove_own(self, name: str = "") -> bool:
        """If this run owns the directory, delete it or the named entry. Return whether anything was deleted."""
        removed = self.is_own() and self._files.delete(
            self._entry(name) if name else self._location, True
        )
        if removed and not name:
            _created_in_this_run.discard(self.path)
        return removed

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or an empty list if the directory is missing."""
        if not self._files.exists(self._location):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        """Return whether the named entry exists under the directory."""
        return self._files.exists(self._entry(name))

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a hidden file and renaming it."""
        stream = self._files.create(self._entry(f".{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f".{name}", name)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry to another path within this directory."""
        self._files.mkdirs(self._entry(new_name).getParent())
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")
