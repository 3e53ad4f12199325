"""Look up which snapshot of a schedule table is in effect on a date."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.values import ColumnOrName, to_column, day

_PAGE_DAYS = 256


@dataclass(frozen=True)
class SnapshotIndex:
    """A table's snapshot dates in ascending order.

    There is at most one per calendar day, regardless of table size. The dates are compiled into a literal lookup table,
    so finding the effective snapshot takes constant time per row and a constant number of plan nodes.
    """

    dates: tuple[date, ...]

    @classmethod
    def of(cls, raw: DataFrame) -> SnapshotIndex:
        """Build an index from the ``partition_date`` values of a raw schedule table, skipping invalid dates."""
        dates_df = (
            raw.select("partition_date")
            .distinct()
            .select(day("partition_date"))
            .dropna()
        )
        return cls(tuple(sorted(row[0] for row in dates_df.collect())))

    def __or__(self, other: SnapshotIndex) -> SnapshotIndex:
        return SnapshotIndex(tuple(sorted({*self.dates, *other.dates})))

    def covering(self, dates: Iterable[date]) -> list[date]:
        """Return the snapshots in effect on any of the given dates."""
        return sorted(
            {
                self.dates[count - 1]
                for count in (bisect_right(self.dates, as_of) for as_of in dates)
                if count
            }
        )

    def in_force(self, as_of: ColumnOrName) -> Column:
        """Return the latest snapshot date on or before ``as_of``, or null if there is none."""
        return self._search(to_column(as_of), [None, *self.dates])

    def after(self, as_of: ColumnOrName) -> Column:
        """Return the earliest snapshot date after ``as_of``, or null if there is none."""
        return self._search(to_column(as_of), [*self.dates, None])

    def _search(self, as_of: Column, results: Sequence[date | None]) -> Column:
        """Return ``results[n]``, where ``n`` is the number of snapshots on or before ``as_of``.

        The lookup table is paged, and runs from the day before the first snapshot to the last snapshot. Identical pages
        are deduplicated, so an outlier snapshot in a distant year adds little overhead.
        """
        ordinals = [snapshot.toordinal() for snapshot in self.dates] or [1]
        first_day = ordinals[0] - 1
        last_day = ordinals[-1]
        pages = {}
        page_offsets = []
        for start in range(first_day, last_day + 1, _PAGE_DAYS):
            page = tuple(
                bisect_right(ordinals, ordinal)
                for ordinal in range(start, start + _PAGE_DAYS)
            )
            page_offsets.append(pages.setdefault(page, len(pages) * _PAGE_DAYS))

        def array_literal(values: list, element_type: str) -> Column:
            return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")

        epoch = date(1970, 1, 1).toordinal()
        offset = F.greatest(
            F.least(
                F.unix_date(as_of) + (epoch - first_day), F.lit(last_day - first_day)
            ),
            F.lit(0),
        )
        index = (
            F.get(array_literal(page_offsets, "int"), (offset / _PAGE_DAYS).cast("int"))
            + offset % _PAGE_DAYS
        )
        count = F.get(
            array_literal([count for page in pages for count in page], "int"), index
        )
        epoch_day = F.get(
            array_literal(
                [result and result.toordinal() - epoch for result in results], "int"
            ),
            count,
        )
        return F.when(as_of.isNotNull(), F.date_from_unix_date(epoch_day))


class VersionedTable:
    """A raw schedule table and the function that cleans it into rows with a ``snapshot_date``."""

    def __init__(
        self,
        raw: DataFrame,
        clean: Callable[[DataFrame], DataFrame],
        snapshots: SnapshotIndex | None = None,
    ):
        self.raw = raw
        self._clean = clean
        self._snapshots = snapshots

    @property
    def snapshots(self) -> SnapshotIndex:
        """The index, built from the raw table because even a snapshot with no valid rows supersedes the previous one."""
        if self._snapshots is None:
            self._snapshots = SnapshotIndex.of(self.raw)
        return self._snapshots

    @cached_property
    def rows(self) -> DataFrame:
        return self._clean(self.raw)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> VersionedTable:
        """Apply ``func`` to the cleaned rows. It must operate within each snapshot."""
        return VersionedTable(
            self.raw, lambda raw: func(self._clean(raw)), self.snapshots
        )

    def select(self, *columns: ColumnOrName) -> VersionedTable:
        return self.transform(lambda df: df.select("snapshot_date", *columns))

    def stored(self, keep: Callable[[DataFrame], DataFrame]) -> VersionedTable:
        """Materialize the cleaned rows with ``keep`` for reuse, and return a table backed by the result."""
        partition_value = F.replace(F.col("snapshot_date").cast("string"), F.lit("-"))
        materialized = keep(self.rows.withColumn("partition_date", partition_value))
        return VersionedTable(
            materialized, lambda df: df.drop("partition_date"), self.snapshots
        )

    def covering(self, dates: Iterable[date]) -> VersionedTable:
        """Filter to the snapshots in effect on any of the given dates, pruning all other partitions."""
        partition_values = [
            snapshot.isoformat().replace("-", "")
            for snapshot in self.snapshots.covering(dates)
        ]
        return VersionedTable(
            self.raw.filter(F.col("partition_date").isin(partition_values)),
            self._clean,
            self.snapshots,
        )

    def on(self, as_of: date) -> DataFrame:
        """Return the rows in effect on the given date."""
        return self.covering([as_of]).rows.drop("snapshot_date")

    def latest(self) -> DataFrame:
        return self.on(date.max)

    def attach(
        self,
        facts: DataFrame,
        as_of: ColumnOrName,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join each fact on ``keys`` to the snapshot in effect on its ``as_of`` date."""
        dated_facts = facts.withColumn("snapshot_date", self.snapshots.in_force(as_of))
        return dated_facts.join(self.rows, ["snapshot_date", *keys], how).drop(
            "snapshot_date"
        )

    def at(self, target_snapshots: SnapshotIndex) -> DataFrame:
        """Forward-fill to a finer snapshot index, repeating each row for every target date on which it is in effect.

        Tables aligned to the union of their snapshots can be joined on ``snapshot_date``.
        """
        if target_snapshots == self.snapshots:
            return self.rows
        snapshot_mapping = (
            self.raw.sparkSession.range(1)
            .select(
                F.explode(
                    F.split(F.lit(",".join(map(str, target_snapshots.dates))), ",")
                ).alias("edition")
            )
            .select(F.col("edition").try_cast("date").alias("edition"))
            .withColumn("snapshot_date", self.snapshots.in_force("edition"))
        )
        joined = self.rows.join(F.broadcast(snapshot_mapping), "snapshot_date")
        return joined.withColumn("snapshot_date", F.col("edition")).select(
            *self.rows.columns
        )
