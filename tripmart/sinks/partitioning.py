"""Table partitioning schemes."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, expr, lit

from tripmart.functions.times import month_start, trip_date
from tripmart.periods import Granularity, Period

Partition = date | int | None


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: ``column`` holds the day, month or raw value of ``source``, a column or SQL expression."""

    column: str
    source: str
    grain: Granularity | None = None

    @classmethod
    def by_value(cls, column: str) -> Partitioning:
        return cls(column, column)

    @property
    def derived(self) -> bool:
        """Whether the partition column is derived from ``source`` and exists only in storage."""
        return self.column != self.source

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        source = expr(self.source)
        if self.grain is None:
            return source
        return trip_date(source) if self.grain == "day" else month_start(source)

    def lies_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching rows in the given partitions. It never evaluates to null."""
        partition_values = expr(
            f"array({', '.join(map(partition_literal, partitions))})"
        )
        return coalesce(
            array_contains(partition_values, self.value()),
            self.value().isNull() & lit(None in partitions),
        )

    def overlapping(self, period: Period) -> dict[date, bool]:
        """Map each partition that overlaps the period to whether it is fully covered."""
        if self.grain is None:
            raise ValueError(f"Partitions by {self.column} are no periods of time")
        partition_bounds = {
            subperiod: Period.around(subperiod.start, self.grain)
            for subperiod in period.split(self.grain)
        }
        return {
            bounds.start.date(): subperiod == bounds
            for subperiod, bounds in partition_bounds.items()
        }


BY_PICKUP_DAY = Partitioning("pickup_day", "pickup_datetime", "day")
BY_FILE_MONTH = Partitioning("month", "file_month", "month")


def partition_literal(partition: Partition) -> str:
    """Format a partition value as a SQL literal."""
    if partition is None:
        return "NULL"
    return f"DATE '{partition}'" if isinstance(partition, date) else f"{partition:d}"
