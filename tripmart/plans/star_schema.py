"""Build the star schema in a warehouse, with staging models as tables and downstream models as views."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from tripmart.execution import run_concurrently
from tripmart.models import star
from tripmart.models.staging import stage_fhv, stage_taxi
from tripmart.operators.columns import union_all
from tripmart.operators.filters import filter_equals
from tripmart.operators.joins import is_broadcastable
from tripmart.plans.backfill import FileBackfill
from tripmart.plans.raw_tables import read_raw_trips
from tripmart.quality.checks import CheckResult, check_table
from tripmart.quality.suites import PAYMENT_CODE_CHECK
from tripmart.schemas import TAXI_TYPES
from tripmart.sinks.warehouse import Table, Warehouse

REPORTING_VIEW = "monthly_revenue_per_location"

# Each view's SQL template and placeholder-to-model mapping, in dependency order.
VIEWS = {
    "int_trips_unioned": (
        star.UNION_TRIPS_SQL,
        {"yellow": "stg_yellow_tripdata", "green": "stg_green_tripdata"},
    ),
    "dim_vendors": (star.DIM_VENDORS_SQL, {"trips": "int_trips_unioned"}),
    "dim_locations": (star.DIM_LOCATIONS_SQL, {"zones": "taxi_zone_lookup"}),
    "fct_trips": (
        star.FCT_TRIPS_SQL,
        {"trips": "int_trips_unioned", "locations": "dim_locations"},
    ),
    "fct_monthly_zone_revenue": (
        star.monthly_zone_revenue_sql(),
        {"fact": "fct_trips", "locations": "dim_locations"},
    ),
    REPORTING_VIEW: (
        "SELECT * FROM {revenue}",
        {"revenue": "fct_monthly_zone_revenue"},
    ),
}


@dataclass(frozen=True)
class StarSchema:
    """A built star schema, with its table names and per-model test results."""

    warehouse: Warehouse
    tables: list[str]
    tests: dict[str, CheckResult]

    def report(self) -> DataFrame:
        """Read monthly revenue per pickup zone from the reporting view."""
        return self.warehouse.table(REPORTING_VIEW).read()

    def summary(self) -> DataFrame:
        """Return one row per model with its materialization, row count and test violation count.

        Counts for all trip-based models take two scans of the staged trips: one through the union view
        and one through the reporting view.
        """
        row_count = count("*")
        counts_by_source = {
            name: {name: row_count}
            for name in (*self.tables, "dim_locations")
            if name not in self.tests
        }
        counts_by_source["int_trips_unioned"] = {
            **{
                _staging_name(service): count_if(col("service_type") == service)
                for service in TAXI_TYPES
            },
            "int_trips_unioned": row_count,
            "dim_vendors": count_distinct("vendor_id"),
        }
        counts_by_source[REPORTING_VIEW] = {
            "fct_trips": coalesce(F.sum("total_monthly_trips"), lit(0)),
            "fct_monthly_zone_revenue": row_count,
            REPORTING_VIEW: row_count,
        }
        return union_all(
            self.warehouse.table(source)
            .read()
            .agg(array(*starmap(self._described, model_counts.items())).alias("models"))
            .select(inline("models"))
            for source, model_counts in counts_by_source.items()
        )

    def _described(self, name: str, row_count: Column) -> Column:
        return struct(
            lit(name).alias("model_name"),
            lit("view" if name in VIEWS else "table").alias("stored_as"),
            row_count.alias("row_count"),
            lit(self.tests[name].violations if name in self.tests else None)
            .cast("bigint")
            .alias("test_violations"),
        )


def staging_table(warehouse: Warehouse, service: str) -> Table:
    """Return the staging table for the yellow, green or for-hire (``fhv``) service."""
    return warehouse.table(_staging_name(service))


def build_star_schema(
    warehouse: Warehouse,
    trips_by_type: Mapping[str, DataFrame],
    zones: DataFrame | None = None,
    fhv: DataFrame | None = None,
) -> StarSchema:
    """Overwrite the tables, define the views and validate payment codes. Test failures do not fail the build.

    If ``zones`` is omitted, the warehouse's existing zone lookup is used. For-hire trips are staged
    if provided; no view depends on them.
    """
    spark = warehouse.spark
    starter_ids = star.starter_ids(spark)
    taxi_models = {
        _staging_name(taxi_type): stage_taxi(df, taxi_type)
        for taxi_type, df in trips_by_type.items()
    }
    models = {
        **taxi_models,
        "starter_ids": starter_ids,
        "starter_id_one": filter_equals(starter_ids, "id", 1),
    }
    if zones is not None:
        models["taxi_zone_lookup"] = zones
    if fhv is not None:
        models[_staging_name("fhv")] = stage_fhv(fhv)

    run_concurrently(
        spark,
        [partial(warehouse.table(name).replace, df) for name, df in models.items()],
    )
    _define_views(warehouse)
    tests = [
        partial(check_table, warehouse.table(name), [PAYMENT_CODE_CHECK])
        for name in taxi_models
    ]
    results = {
        name: result
        for name, [result] in zip(
            taxi_models, run_concurrently(spark, tests), strict=True
        )
    }
    return StarSchema(warehouse, list(models), results)


def build_from_files(
    warehouse: Warehouse,
    listing: DataFrame,
    landing_root: str,
    start: str | date,
    end: str | date,
    zones: DataFrame | None = None,
) -> StarSchema:
    """Backfill the raw tables from gzipped monthly files, then build the star schema on them."""
    FileBackfill(warehouse, landing_root).run(listing, start, end)
    return build_star_schema(warehouse, read_raw_trips(warehouse), zones)


def _define_views(warehouse: Warehouse) -> None:
    locations_sql = "{locations}"
    if is_broadcastable(warehouse.table("taxi_zone_lookup").read()):
        locations_sql = "(SELECT /*+ BROADCAST(small) */ * FROM {locations} AS small)"
    for name, (statement, inputs) in VIEWS.items():
        tables = {
            placeholder: warehouse.table(model) for placeholder, model in inputs.items()
        }
        warehouse.replace_view(
            name, statement.replace("{locations}", locations_sql), **tables
        )


def _staging_name(service: str) -> str:
    return f"stg_{service}_tripdata"
