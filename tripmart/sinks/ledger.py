"""Persistent progress tracking, so that an interrupted job can resume."""

from __future__ import annotations

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.execution import create_local_df
from tripmart.periods import Period
from tripmart.schemas import INT, STRING, TIMESTAMP_NTZ, schema_of
from tripmart.sinks.warehouse import Table

LEDGER_SCHEMA = schema_of(
    subject=STRING,
    period_start=TIMESTAMP_NTZ,
    period_end=TIMESTAMP_NTZ,
    finished_in_run=INT,
)


class Ledger:
    """Tracks the completed periods for each subject, as seen by a single job run.

    A period is recorded after its output is written. A failure between the two steps makes the next run
    reprocess it, so writes must overwrite the period rather than append to it.
    """

    def __init__(self, table: Table) -> None:
        table.create(LEDGER_SCHEMA)
        entries = table.read().collect()
        self._table = table
        self._finished = {
            (entry.subject, Period(entry.period_start, entry.period_end))
            for entry in entries
        }
        self._lock = threading.Lock()
        self.run_no = max((entry.finished_in_run for entry in entries), default=0) + 1

    def pending(self, subject: str, periods: Iterable[Period]) -> list[Period]:
        """Return the given periods that no run has completed for the subject."""
        return [period for period in periods if (subject, period) not in self._finished]

    def record(self, subject: str, periods: list[Period]) -> None:
        """Mark the periods as completed by the current run."""
        entries = [
            (subject, period.start, period.end, self.run_no) for period in periods
        ]
        with self._lock:
            self._table.append(
                create_local_df(self._table.spark, entries, LEDGER_SCHEMA).coalesce(1)
            )
            self._finished.update((subject, period) for period in periods)


def read_finished_periods(table: Table) -> DataFrame:
    """Return the latest ledger entry per subject and period, since retrying a killed run can leave duplicates."""
    grouped_entries = table.read().groupBy("subject", "period_start", "period_end")
    return grouped_entries.agg(F.max("finished_in_run").alias("finished_in_run"))
