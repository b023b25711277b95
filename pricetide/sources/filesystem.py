"""Basic file operations using the Hadoop file system that Spark resolves for a path."""

import time
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it.

    Each instance tracks the entries it creates and can delete only those entries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._last_needed: dict[str, float] = {}
        self.path = self._files.makeQualified(self._new_path(path)).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self._files.exists(self._at(name)):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        ]

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def ensure(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._at(name))

    def reserve(self, parent: str) -> str:
        """Reserve a unique relative path under ``parent`` for the caller to write to."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self._last_needed[name] = time.monotonic()
        return name

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        if self._files.exists(self._at(name)):
            raise FileExistsError(self.path_of(name))
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._at(name)):
            raise OSError(f"could not publish {self.path_of(name)}")
        self._last_needed[name] = time.monotonic()

    def remove_created(self, keep: set[str], grace_seconds: float) -> None:
        """Delete tracked entries that have not been in ``keep`` for at least ``grace_seconds``."""
        now = time.monotonic()
        for name, last_needed in list(self._last_needed.items()):
            if name in keep:
                self._last_needed[name] = now
            elif now - last_needed >= grace_seconds:
                self._files.delete(self._at(name), True)
                del self._last_needed[name]

    def _at(self, name: str):
        return self._new_path(self.path_of(name))
