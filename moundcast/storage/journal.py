"""An append-only commit log of sequentially numbered JSON records, each written atomically."""

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from moundcast.storage.files import create_text, exists, read_text


@dataclass(frozen=True)
class Journal:
    """A single-writer log. Data is written to a separate folder and is committed once a record references it."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        """Count records by exponential search. Numbering has no gaps, so no folder listing is needed."""
        upper_bound = 1
        while exists(self.spark, self._location(upper_bound - 1)):
            upper_bound *= 2
        candidates = range(upper_bound - 1)
        return bisect_left(
            candidates,
            True,
            upper_bound // 2,
            key=lambda i: not exists(self.spark, self._location(i)),
        )

    def __getitem__(self, number: int) -> dict:
        if not exists(self.spark, self._location(number)):
            raise IndexError(f"{self.folder} has no record {number}")
        return json.loads(read_text(self.spark, self._location(number)))

    def last(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        return next(reversed(self), None)

    def append(self, record: dict) -> None:
        """Append a record to the log."""
        create_text(self.spark, self._location(len(self)), json.dumps(record))

    def _location(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"
