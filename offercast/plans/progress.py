"""Track completed steps so that an interrupted run can resume."""

import re
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import SparkSession

from offercast.sources.folders import create_marker, list_names

_MARKER_PATTERN = re.compile(r"(\d+)\.(\w+)\.(\w+)")


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks progress with numbered marker files in `folder`, which is shared by all runs on the same tables."""

    spark: SparkSession
    folder: str
    run_key: str

    def finished(self) -> set[str]:
        """Return the steps this run has recorded since another run last used the tables."""
        run_entries = takewhile(
            lambda entry: entry[1] == self.run_key, reversed(self._entries())
        )
        return {step for _, _, step in run_entries}

    def record(self, step: str) -> None:
        sequence_number = max((entry[0] for entry in self._entries()), default=0) + 1
        create_marker(
            self.spark, f"{self.folder}/{sequence_number:06d}.{self.run_key}.{step}"
        )

    def _entries(self) -> list[tuple[int, str, str]]:
        matches = map(_MARKER_PATTERN.fullmatch, list_names(self.spark, self.folder))
        return sorted((int(match[1]), match[2], match[3]) for match in matches if match)
