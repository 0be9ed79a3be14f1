"""Track changes to trips across extractions. Each function takes typed rows that have not been deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_and,
    bit_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
)

from tripmart.execution import materialize
from tripmart.functions.numbers import is_finite
from tripmart.graphs.components import connected_components
from tripmart.operators.dedup import first_per_key, order_keys_timestamps_first
from tripmart.operators.filters import filter_not_null
from tripmart.operators.joins import broadcast_if_small, join_null_safe
from tripmart.schemas import ROUTE_KEY, TRIP_KEY

TRACKED_COLUMNS = ("dropoff_datetime", "passenger_count", "payment_type", "tip_amount")
# A correction changes one of these columns at a time, so consecutive versions match on the other two.
CORRECTABLE_COLUMNS = ("pickup_datetime", "dropoff_datetime", "total_amount")

_EXTRACTION_KEY = ["_source_url", "extracted_at"]
_NOW, _BEFORE, _BOTH = 1, 2, 3


def diff_extractions(trips: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged trips between consecutive extractions of each source file.

    Each row is emitted twice with a presence flag: ``_NOW`` for its own extraction and ``_BEFORE`` for the
    next. Aggregating the flags bitwise by row and then by trip key diffs the extractions without a self-join.
    """
    source_window = Window.partitionBy("_source_url").orderBy("extracted_at")
    extractions = materialize(
        trips.groupBy(*_EXTRACTION_KEY)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "previous_extracted_at": lag("extracted_at").over(source_window),
                "next_extracted_at": lead("extracted_at").over(source_window),
                # The URL can be larger than the rest of the row, so shuffle its hash instead.
                "source": unhex(md5("_source_url")),
            }
        )
    )
    value_cols = [name for name in trips.columns if name not in _EXTRACTION_KEY]
    flagged = (
        trips.join(broadcast_if_small(extractions), _EXTRACTION_KEY)
        .selectExpr(
            "source",
            *value_cols,
            f"stack(2, extracted_at, {_NOW}, next_extracted_at, {_BEFORE}) AS (fetch, mark)",
        )
        .filter("fetch IS NOT NULL")
    )
    change_conditions = {
        "added_keys": f"some_row = {_NOW}",
        "removed_keys": f"some_row = {_BEFORE}",
        "changed_keys": f"some_row = {_BOTH} AND every_row != {_BOTH}",
        "unchanged_keys": f"every_row = {_BOTH}",
    }
    change_counts = (
        flagged.groupBy("source", "fetch", *value_cols)
        .agg(bit_or("mark").alias("mark"))
        .groupBy("source", "fetch", *TRIP_KEY)
        .agg(bit_or("mark").alias("some_row"), bit_and("mark").alias("every_row"))
        .groupBy("source", col("fetch").alias("extracted_at"))
        .agg(
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in change_conditions.items()
            ]
        )
    )
    summary = extractions.join(change_counts, ["source", "extracted_at"])
    return summary.select(
        *_EXTRACTION_KEY, "previous_extracted_at", "row_count", *change_conditions
    )


def trip_version_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per trip version, valid from its first extraction until the next version's.

    Trips are first deduplicated per extraction, so each window partition is bounded by the number of extractions.
    """
    tiebreakers = [asc_nulls_last(name) for name in TRACKED_COLUMNS]
    snapshots = first_per_key(trips, [*TRIP_KEY, "extracted_at"], tiebreakers)
    trip_window = Window.partitionBy(
        *order_keys_timestamps_first(trips, TRIP_KEY)
    ).orderBy("extracted_at")
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        snapshots.withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(trip_window)),
        )
        .filter("NOT unchanged")
        .select(
            *TRIP_KEY,
            row_number().over(trip_window).alias("version_no"),
            *TRACKED_COLUMNS,
            col("extracted_at").alias("valid_from"),
            lead("extracted_at").over(trip_window).alias("valid_to"),
        )
    )


def link_trip_versions(trips: DataFrame) -> DataFrame:
    """Merge versions transitively linked by corrections into one row per trip, keeping the one that sorts first."""
    versions = materialize(
        filter_not_null(trips, *ROUTE_KEY, "dropoff_datetime")
        .filter(is_finite(col("total_amount")))
        .groupBy(*ROUTE_KEY, *CORRECTABLE_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
        .withColumn("version_id", monotonically_increasing_id())
    )
    components = connected_components(_correction_links(versions)).withColumnRenamed(
        "node", "version_id"
    )
    labelled = versions.join(broadcast_if_small(components), "version_id", "left")
    corrected = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min(struct(*ROUTE_KEY, *CORRECTABLE_COLUMNS)).alias("smallest"),
            count("*").alias("version_count"),
            F.sum("row_count").alias("row_count"),
            F.max("last_extracted_at").alias("last_extracted_at"),
        )
        .select("smallest.*", "version_count", "row_count", "last_extracted_at")
    )
    # Most trips were never corrected and can skip the aggregation.
    uncorrected = labelled.filter("component IS NULL").withColumn(
        "version_count", lit(1)
    )
    return corrected.union(uncorrected.select(*corrected.columns))


def _correction_links(versions: DataFrame) -> DataFrame:
    """Link versions that differ in only one column to their group's lowest version ID, avoiding pairwise edges."""
    masked_keys = [
        struct(
            *[
                (lit(None) if name == masked_col else col(name)).alias(name)
                for name in CORRECTABLE_COLUMNS
            ]
        )
        for masked_col in CORRECTABLE_COLUMNS
    ]
    join_keys = [*CORRECTABLE_COLUMNS, *ROUTE_KEY]
    candidates = versions.select(
        col("version_id").alias("src"), *ROUTE_KEY, inline(array(*masked_keys))
    )
    match_groups = candidates.groupBy(*join_keys).agg(
        F.min("src").alias("dst"), count("*").alias("versions")
    )
    representatives = broadcast_if_small(
        materialize(match_groups.filter("versions > 1"))
    )
    return join_null_safe(candidates, representatives, join_keys).select("src", "dst")
