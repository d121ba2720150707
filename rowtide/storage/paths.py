"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        """Create a small text file atomically. Never overwrites an existing file."""
        parent = SharedPath(self._spark, self._path.getParent().toString())
        temp_file = parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        temp_file.publish_as(self)

    def publish_as(self, target: SharedPath) -> None:
        """Rename this file or directory to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target}: another writer got there first"
            )


class _ManagedPath(SharedPath):
    """A path created by the running job. These are the only paths this package ever deletes."""

    def remove(self) -> None:
        self._files.delete(self._path, True)


class ManagedFolder(_ManagedPath):
    """A directory with a generated, unique name."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")


class ManagedCheckpoint(_ManagedPath):
    """The checkpoint files backing a DataFrame returned directly by `checkpoint`."""

    def __init__(self, df: DataFrame):
        super().__init__(
            df.sparkSession,
            df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
        )
