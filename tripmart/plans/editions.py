"""Load monthly files incrementally, so that each month can succeed, fail or be reloaded independently.

The publisher may replace a file with a new version (its ``edition``). A persistent load log tracks the
loaded version of each month, so runs are idempotent and need no list of changed or failed files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tripmart.execution import MAX_BATCH_BYTES, batch_by_size, create_local_df
from tripmart.operators.dedup import first_per_key
from tripmart.schemas import DATE, INT, STRING, schema_of
from tripmart.sinks.warehouse import Table
from tripmart.sources.csv_files import CsvFile, inspect_csv
from tripmart.sources.landing import land_files
from tripmart.sources.manifest import MONTH_KEY
from tripmart.sources.monthly import Month, MonthlyFile, get_file_statuses

log = logging.getLogger(__name__)

MISSING = "missing"
WAITING = "waiting"
LOADING = "loading"
LOADED = "loaded"
FAILED = "failed"

# Callback that writes the landed files, replacing any existing rows for the given months.
MonthWriter = Callable[[Sequence[CsvFile], Sequence[Month]], None]


class MonthLoad(NamedTuple):
    """A month's load state. ``edition`` is the loaded file version: None if never loaded, empty during a write."""

    status: str = MISSING
    cause: str | None = None
    stamp: str | None = None
    edition: str | None = None
    loaded_in_run: int | None = None


_LOAD_LOG_SCHEMA = schema_of(
    taxi_type=STRING,
    file_month=DATE,
    status=STRING,
    cause=STRING,
    stamp=STRING,
    edition=STRING,
    loaded_in_run=INT,
    run_no=INT,
    entry_no=INT,
)


def read_month_load_states(table: Table, after_run: int | None = None) -> DataFrame:
    """Return the latest load log entry for each month, optionally as of the end of run ``after_run``."""
    entries = (
        table.read()
        if after_run is None
        else table.read().filter(col("run_no") <= after_run)
    )
    return first_per_key(entries, MONTH_KEY, [desc("entry_no")])


class LoadLog:
    """Tracks each month's load state during a run. ``run_no`` defaults to one past the last run that saved a change."""

    def __init__(self, table: Table, run_no: int | None = None) -> None:
        entries = read_month_load_states(table).collect() if table.exists() else []
        table.create(_LOAD_LOG_SCHEMA)
        self.table = table
        get_state_fields = itemgetter(*MonthLoad._fields)
        self.months = {
            (row.taxi_type, row.file_month): MonthLoad(*get_state_fields(row))
            for row in entries
        }
        self.run_no = run_no or max((row.run_no for row in entries), default=0) + 1
        self._saved = dict(self.months)
        self._entry_no = max((row.entry_no for row in entries), default=0)

    def of(self, month: Month) -> MonthLoad:
        return self.months.get(month, MonthLoad())

    def change(self, month: Month, **changes: object) -> None:
        self.months[month] = self.of(month)._replace(**changes)

    def save(self) -> None:
        self._entry_no += 1
        changed = self.months.items() - self._saved.items()
        if entries := [
            (*month, *state, self.run_no, self._entry_no) for month, state in changed
        ]:
            self.table.append(
                create_local_df(self.table.spark, entries, _LOAD_LOG_SCHEMA).coalesce(1)
            )
        self._saved = dict(self.months)


def load_changed_files(
    load_log: LoadLog,
    files: Sequence[MonthlyFile],
    landing_root: str,
    write: MonthWriter,
    reload: bool = False,
    step_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Land and ``write`` gzipped files that are new, changed or partially loaded, or all of them if ``reload``.

    A loaded file is only reread if its size or modification time has changed, and only rewritten if
    its content has. A corrupt or truncated file is marked as failed and none of its rows are written.
    Files are processed in batches of ``step_bytes``, which limits cache size and work lost on interruption.
    """
    spark = load_log.table.spark
    file_statuses = get_file_statuses(spark, files)
    loaded = {
        (month, state.stamp)
        for month, state in load_log.months.items()
        if state.status == LOADED and not reload
    }
    pending = [
        file for file in files if (file.month, file_statuses[file].stamp) not in loaded
    ]
    pending.sort(key=lambda file: file.file_month)
    for batch in batch_by_size(
        pending, lambda file: file_statuses[file].size, step_bytes
    ):
        readable, errors = inspect_csv(spark, batch)
        for file, error in errors.items():
            log.warning("Could not load %s: %s", file.source_url, error)
            load_log.change(file.month, status=FAILED, cause=error)

        if changed := [
            csv
            for csv in readable
            if reload or csv.edition != load_log.of(csv.file.month).edition
        ]:
            existing_months = [
                csv.file.month
                for csv in changed
                if load_log.of(csv.file.month).edition is not None
            ]
            for csv in changed:
                load_log.change(
                    csv.file.month,
                    status=LOADING,
                    edition="",
                    loaded_in_run=load_log.run_no,
                )
            load_log.save()
            write(land_files(spark, changed, landing_root), existing_months)
        for csv in readable:
            stamp = file_statuses[csv.file].stamp
            load_log.change(
                csv.file.month,
                status=LOADED,
                cause=None,
                stamp=stamp,
                edition=csv.edition,
            )
        load_log.save()
    load_log.save()
