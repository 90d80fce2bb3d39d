"""Folder operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A path wrapper for file system operations that the DataFrame API doesn't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str = ""):
        return self._new_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the entry names in the folder or a subfolder. Return an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        ]

    def move(self, source: str, target: str) -> None:
        """Rename an entry. The target must not already exist."""
        if self.exists(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"Could not move {self / source} to {self / target}.")

    def make(self, name: str) -> None:
        """Create a subfolder if it doesn't exist."""
        self._files.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = _generate_temp_name()
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def remember(self, name: str, default_text: str) -> str:
        """Return the contents of the named file, creating it with `default_text` if it doesn't exist."""
        if self.exists(name):
            return self.read_text(name)
        self.write_text(name, default_text)
        return default_text

    def write_draft(self, writer: DataFrameWriter) -> "Draft":
        """Write Parquet files to a new staging subfolder that readers ignore."""
        temp_name = _generate_temp_name()
        writer.parquet(self / temp_name)
        return Draft(self, temp_name)


class Draft:
    """A handle to a subfolder written by this run. This module can delete only these subfolders."""

    def __init__(self, parent: Folder, name: str):
        self.parent = parent
        self.name = name

    def publish_as(self, name: str) -> None:
        """Publish all files atomically by renaming the subfolder to `name`."""
        self.parent.move(self.name, name)
        self.name = name

    def discard(self) -> None:
        """Delete the subfolder and its contents."""
        self.parent._files.delete(self.parent._at(self.name), True)


def _generate_temp_name() -> str:
    return f"_draft-{uuid.uuid4().hex}"
