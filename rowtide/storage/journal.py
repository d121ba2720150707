"""A commit log of small, sequentially numbered JSON files. The latest entry holds the current state."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from rowtide.storage.paths import SharedPath


class Journal:
    """A log of immutable entries, each written atomically so readers always see a complete state."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.folder = path
        self._length = 0
        self._newest: dict[str, Any] = {}

    def __len__(self) -> int:
        # Find newer entries by exponential search, since listing a long journal would be slow.
        length, step = self._length, 1
        while step:
            if self._file(length + step).exists():
                length, step = length + step, step * 2
            else:
                step //= 2
        if length != self._length:
            self._length, self._newest = length, self.entry(length)
        return length

    def newest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if there is none."""
        return self._newest if len(self) else {}

    def entry(self, version: int) -> dict[str, Any]:
        """Return the entry for the given version. Versions start at 1."""
        return json.loads(self._file(version).read_text())

    def add(self, entry: dict[str, Any]) -> None:
        """Append an entry after the last version seen. Fails if another writer has committed since."""
        self._file(self._length + 1).create_text(json.dumps(entry))
        self._length, self._newest = self._length + 1, entry

    def _file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self.folder}/{version:012d}.json")
