"""A durable commit log for tracking job progress."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from sillon.sources import files


@dataclass(frozen=True)
class CommitLog:
    """An append-only, single-writer log that stores each small JSON entry in its own numbered file."""

    spark: SparkSession
    folder: str

    def append(self, **entry: Any) -> None:
        """Append an entry atomically."""
        files.create_text_file(
            self.spark, self._path(self._length()), json.dumps(entry)
        )

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first."""
        return [self._read(index) for index in range(self._length())]

    def last(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the log is empty."""
        length = self._length()
        return self._read(length - 1) if length else {}

    def _length(self) -> int:
        """Count entries by binary search. A stream appends on every batch, so listing them would keep slowing down."""

        def is_missing(index: int) -> bool:
            return not files.exists(self.spark, self._path(index))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _path(self, index: int) -> str:
        return f"{self.folder}/{index:09d}.json"

    def _read(self, index: int) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self._path(index)))
