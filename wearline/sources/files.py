"""File system operations that DataFrame readers and writers don't provide."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Names are relative to it, and no method deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any name matches the glob ``pattern``."""
        return len(self._matches(pattern)) > 0

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names that match the glob ``pattern``."""
        return sorted(match.getPath().getName() for match in self._matches(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_path = self / f"{uuid.uuid4().hex}.part"
        stream = self._files.create(self._hadoop_path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(temp_path, name)

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def move_in(self, source: str, name: str) -> None:
        """Move the file or directory at ``source`` to ``name``, which must not already exist."""
        if self.has(name):
            raise FileExistsError(self / name)
        if not self._files.rename(
            self._hadoop_path(source), self._hadoop_path(self / name)
        ):
            raise OSError(f"Could not move {source} to {self / name}")

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return (
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )
