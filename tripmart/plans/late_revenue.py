"""Incrementally update the monthly revenue table with late-arriving trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    collect_list,
    explode,
    flatten,
    lit,
)

from tripmart.execution import cached, create_local_df
from tripmart.models.star import monthly_zone_revenue
from tripmart.operators.joins import join_null_safe
from tripmart.schemas import STRING, schema_of
from tripmart.sinks.partitioning import Partitioning
from tripmart.sinks.warehouse import Table, Warehouse

_GROUP_KEYS = ("revenue_month", "service_type", "pu_location_id")
_BATCH_LOG_SCHEMA = schema_of(batch_id=STRING)


@dataclass(frozen=True)
class MonthlyRevenue:
    """Monthly zone revenue, with a ``late_trips`` column counting the trips added by late batches.

    Incrementing a total is not idempotent, so completed batches are logged and skipped on replay. Until
    a batch is logged, each row's ``applied_batches`` prevents it from being counted twice.
    """

    warehouse: Warehouse
    locations: DataFrame

    @property
    def table(self) -> Table:
        return self.warehouse.table(
            "monthly_zone_revenue", Partitioning("month", "revenue_month", "month")
        )

    @property
    def _finished(self) -> Table:
        return self.table.beside("batches")

    def read(self) -> DataFrame:
        return self.table.read().drop("applied_batches")

    def rebuild(self, fact_trips: DataFrame) -> None:
        """Overwrite the table with totals aggregated from ``fact_trips`` and reset the batch log."""
        tracking_defaults = {
            "late_trips": lit(0).cast("bigint"),
            "applied_batches": array().cast("array<string>"),
        }
        self.table.replace(
            monthly_zone_revenue(fact_trips, self.locations).withColumns(
                tracking_defaults
            )
        )
        self._finished.drop()

    def add_late_trips(self, late_trips: DataFrame, batch_id: str) -> None:
        """Add a batch of fact trips to the totals, rewriting only the affected month partitions."""
        self._finished.create(_BATCH_LOG_SCHEMA)
        if self._finished.read().filter(col("batch_id") == batch_id).isEmpty():
            self._apply(late_trips, batch_id)
            self._finished.append(
                create_local_df(self.warehouse.spark, [(batch_id,)], _BATCH_LOG_SCHEMA)
            )

    def _apply(self, late_trips: DataFrame, batch_id: str) -> None:
        increments = monthly_zone_revenue(late_trips, self.locations).withColumns(
            {
                "late_trips": col("total_monthly_trips"),
                "applied_batches": array(lit(batch_id)),
            }
        )
        self.table.create(increments.schema)
        with cached(increments):
            existing_df = self.table.read_partitions(
                self.table.partitions_of(increments)
            )
            already_applied = existing_df.filter(
                array_contains("applied_batches", batch_id)
            )
            tracked_batches = existing_df.select(
                explode("applied_batches").alias("batch_id")
            ).distinct()
            pending_ids = [
                row.batch_id
                for row in tracked_batches.join(
                    self._finished.read(), "batch_id", "anti"
                ).collect()
            ]
            applied_batches = array_intersect(
                flatten(collect_list("applied_batches")), lit([*pending_ids, batch_id])
            )
            self.table.overwrite_partitions(
                existing_df.unionByName(
                    join_null_safe(increments, already_applied, _GROUP_KEYS, "anti")
                )
                .groupBy(*_GROUP_KEYS)
                .agg(
                    F.max("pickup_zone").alias("pickup_zone"),
                    F.sum("revenue_monthly_total_amount").alias(
                        "revenue_monthly_total_amount"
                    ),
                    F.sum("total_monthly_trips").alias("total_monthly_trips"),
                    F.sum("late_trips").alias("late_trips"),
                    applied_batches.alias("applied_batches"),
                )
            )
