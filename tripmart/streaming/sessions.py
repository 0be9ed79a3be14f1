"""Sessionize for-hire vehicle (FHV) trips by dispatching base."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tripmart.execution import cached, sql_with_inputs
from tripmart.functions.times import time_slot
from tripmart.functions.trips import normalize_base_number
from tripmart.operators.columns import pushdown_barrier
from tripmart.operators.filters import filter_not_null
from tripmart.periods import Granularity
from tripmart.sinks.partitioning import Partitioning
from tripmart.sinks.warehouse import Table, Warehouse
from tripmart.streaming.runner import StreamRun, with_batch_id

SESSIONS_VIEW = "base_sessions"


@dataclass(frozen=True)
class BaseSessions:
    """Groups each base's trips into sessions whose consecutive pickups are at most ``gap_minutes`` apart.

    A late trip can merge sessions of any age, so Spark's session windows would need unbounded state.
    Instead, sessions are stored as *bursts*: segments split at day or month partition boundaries. Each
    batch is merged into the partitions it affects, and a view merges only the bursts near a boundary.
    """

    warehouse: Warehouse
    gap_minutes: int = 30
    grain: Granularity = "month"

    @property
    def bursts(self) -> Table:
        return self.warehouse.table(
            "base_bursts",
            Partitioning(f"pickup_{self.grain}", "session_start", self.grain),
        )

    def start(self, staged_fhv_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Create the sessions view and start writing bursts from a stream of staged FHV trips."""
        columns = {
            "base_num": normalize_base_number(col("dispatching_base_num")),
            "pickup": col("pickup_datetime"),
        }
        dispatches_df = filter_not_null(
            staged_fhv_df.select(pushdown_barrier(columns)), *columns
        )
        self.bursts.create(with_batch_id(self._bursts_of(dispatches_df), 0).schema)
        self.warehouse.replace_view(
            SESSIONS_VIEW, self._sessions_sql(), bursts=self.bursts
        )
        return run.start(dispatches_df, self._merge)

    def read(self) -> DataFrame:
        """Return one row per session so far, with its first and last pickup times and trip count."""
        return self.warehouse.table(SESSIONS_VIEW).read()

    def _merge(self, dispatches_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the bursts table. Each partition stores its last batch ID to make replays idempotent."""
        table = self.bursts
        with cached(self._bursts_of(dispatches_df)) as bursts_df:
            partitions = table.partitions_of(bursts_df)
            committed = table.partitions_of(
                table.read_partitions(partitions).filter(col("batch_id") >= batch_id)
            )
            if pending := set(partitions) - set(committed):
                existing_df = table.read_partitions(pending).drop("batch_id")
                combined_df = bursts_df.filter(
                    table.layout.lies_in(pending)
                ).unionByName(existing_df)
                merge_sql = self._chaining_sql(
                    "{pieces}", f"base_num, {self._period_sql('session_start')}"
                )
                table.overwrite_partitions(
                    with_batch_id(
                        sql_with_inputs(merge_sql, pieces=combined_df), batch_id
                    )
                )

    def _bursts_of(self, dispatches_df: DataFrame) -> DataFrame:
        """Pre-aggregate trips to limit rows per base. A ``gap_minutes`` time bucket never spans two sessions."""
        bucket = time_slot(col("pickup"), self.gap_minutes * 60).alias("slot")
        bursts_df = dispatches_df.groupBy(
            "base_num", bucket, expr(f"{self._period_sql('pickup')} AS period")
        ).agg(
            F.min("pickup").alias("session_start"),
            F.max("pickup").alias("session_end"),
            count("*").alias("trip_count"),
        )
        return bursts_df.drop("slot", "period")

    def _period_sql(self, time_expr: str) -> str:
        return (
            f"CAST({time_expr} AS DATE)"
            if self.grain == "day"
            else f"trunc(CAST({time_expr} AS DATE), 'month')"
        )

    def _sessions_sql(self) -> str:
        gap = f"INTERVAL {self.gap_minutes:d} MINUTES"
        within_partition = f"{self._period_sql(f'session_start - {gap}')} = {self._period_sql(f'session_end + {gap}')}"
        return f"""
        SELECT base_num, session_start, session_end, trip_count FROM {{bursts}} WHERE {within_partition}
        UNION ALL
        {self._chaining_sql(f"{{bursts}} WHERE NOT {within_partition}", "base_num")}
        """

    def _chaining_sql(self, source: str, group_keys: str) -> str:
        window = f"PARTITION BY {group_keys} ORDER BY session_start"
        return f"""
        SELECT base_num, min(session_start) AS session_start, max(session_end) AS session_end,
               sum(trip_count) AS trip_count
        FROM (
            SELECT *, count_if(session_start - so_far > INTERVAL {self.gap_minutes:d} MINUTES) OVER ({window}) AS gaps
            FROM (
                SELECT *, max(session_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
                FROM {source}
            )
        )
        GROUP BY {group_keys}, gaps
        """
