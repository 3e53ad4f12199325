"""Track a refresh's last processed version and the lake versions that contribute to each date partition."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from layover.sinks.folders import HadoopPath


@dataclass
class PartitionLineage:
    """The inclusive version ranges (``spans``) whose batches contributed rows to each table and date.

    Adjacent spans are merged, so a date has one for its on-time polls and one per consecutive run of late polls, however
    often the refresh runs. Versions up to ``unnoted`` were merged without lineage and may affect any date.
    """

    version: int = 0
    unnoted: int = 0
    spans: dict[str, dict[str, list[list[int]]]] = field(default_factory=dict)

    @classmethod
    def read(cls, file: HadoopPath) -> PartitionLineage:
        """Read the lineage from a file. If it is missing or truncated, no version counts as processed."""
        try:
            state = json.loads(file.read()) if file.exists() else {"version": 0}
        except ValueError:
            return cls()
        return cls(**{"unnoted": state["version"]} | state)

    def write(self, file: HadoopPath, version: int) -> None:
        self.version = version
        file.touch(json.dumps(asdict(self)))

    def note(self, table: str, dates: Iterable[date], latest_version: int) -> None:
        """Record that the versions after the last processed one, up to ``latest_version``, have rows on these dates."""
        for day in dates:
            spans = self.spans.setdefault(table, {}).setdefault(day.isoformat(), [])
            if spans and spans[-1][1] >= self.version:
                spans[-1][1] = latest_version
            else:
                spans.append([self.version + 1, latest_version])

    def versions(self, table: str, dates: Iterable[date]) -> set[int]:
        """Return the versions whose batches may have rows on any of the dates."""
        spans = {
            tuple(span)
            for day in dates
            for span in self.spans.get(table, {}).get(day.isoformat(), [])
        }
        return {
            version
            for first, last in {(1, self.unnoted), *spans}
            for version in range(first, last + 1)
        }
