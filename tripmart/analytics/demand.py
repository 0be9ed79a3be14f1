"""Trip demand metrics by location and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count_if,
    desc,
    expr,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    row_number,
    stack,
    when,
)

from tripmart.execution import materialize
from tripmart.functions.times import iso_weekday, month_start, time_slot, trip_date
from tripmart.functions.trips import normalize_base_number
from tripmart.models.star import join_location
from tripmart.operators.columns import pushdown_barrier
from tripmart.operators.dedup import first_per_key
from tripmart.operators.filters import filter_not_null
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ranks import with_cumulative_counts
from tripmart.schemas import ROUTE_KEY, TAXI_TYPES, TIMESTAMP_NTZ

# Must divide a day evenly so that no slot crosses midnight.
SLOT_SECONDS = 5 * 60
# Caps the time range of each window partition to limit skew in busy slots.
SUBSLOT_SECONDS = 10


def zone_pair_flows(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute trip count, mean duration, reverse trip count and net flow per origin-destination pair."""
    duration = col("trip_duration")
    trip_count = col("trip_count")
    pair_total = F.sum(trip_count).over(
        Window.partitionBy(least(*ROUTE_KEY), greatest(*ROUTE_KEY))
    )
    reverse_count = when(
        col("pu_location_id") == col("do_location_id"), trip_count
    ).otherwise(pair_total - trip_count)
    return (
        fact.groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            avg(when(duration > 0, duration)).alias("avg_seconds"),
        )
        .withColumn("return_trips", reverse_count)
        .withColumn("net_trips", trip_count - col("return_trips"))
        .transform(join_location, locations, "pu_location_id", pickup_zone="zone")
        .transform(join_location, locations, "do_location_id", dropoff_zone="zone")
        .select(
            *ROUTE_KEY,
            "pickup_zone",
            "dropoff_zone",
            "trip_count",
            "avg_seconds",
            "return_trips",
            "net_trips",
        )
    )


def hourly_demand_profile(fact: DataFrame) -> DataFrame:
    """Count trips by pickup zone, weekday and hour, adding the share of the zone total and a peak-hour flag."""
    pickup = col("pickup_datetime")
    trip_count = col("trip_count")
    zone_window = Window.partitionBy("pu_location_id")
    rank_window = zone_window.orderBy(trip_count.desc(), "iso_weekday", "pickup_hour")
    return (
        filter_not_null(fact, "pickup_datetime")
        .groupBy(
            "pu_location_id",
            iso_weekday(pickup).alias("iso_weekday"),
            hour(pickup).alias("pickup_hour"),
        )
        .agg(F.count("*").alias("trip_count"))
        .withColumn("zone_share", trip_count / F.sum(trip_count).over(zone_window))
        .withColumn("is_peak", row_number().over(rank_window) == 1)
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips and its earliest timestamp, per service and day.

    Trips are first aggregated into slots of a few minutes, giving the exact concurrency at slot boundaries
    and an upper bound within each slot. A sweep line then runs only over slots whose upper bound reaches the
    day's highest boundary concurrency, so most trips are never shuffled and no task sorts a whole slot.
    """
    day_keys = ["service_type", "service_date"]
    slot_keys = ["slot", "service_type"]
    delta = col("change")
    event_time = col("instant")
    net_delta = col("net")
    deltas = _concurrency_deltas(trips).withColumn(
        "slot", time_slot(event_time, SLOT_SECONDS)
    )
    candidate_slots = materialize(
        deltas.groupBy(*slot_keys, trip_date(event_time).alias("service_date"))
        .agg(F.sum(delta).alias("net"), count_if(delta > 0).alias("starts"))
        .withColumn(
            "opening",
            F.sum(net_delta).over(Window.partitionBy(*day_keys).orderBy("slot"))
            - net_delta,
        )
        .withColumn(
            "known_level",
            F.max(col("opening") + net_delta).over(Window.partitionBy(*day_keys)),
        )
        .filter("opening + starts >= known_level")
        .select(*slot_keys, "service_date", "opening")
    )
    candidate_deltas = (
        deltas.join(broadcast_if_small(candidate_slots), slot_keys)
        .groupBy(*candidate_slots.columns, event_time)
        .agg(F.sum(delta).alias("copies"))
        .withColumn("stretch", time_slot(event_time, SUBSLOT_SECONDS))
    )
    return (
        with_cumulative_counts(candidate_deltas, slot_keys, ["stretch"], ["instant"])
        .withColumn("level", expr("opening + rows_before + copies"))
        .transform(first_per_key, day_keys, [desc("level"), event_time])
        .selectExpr(*day_keys, "level AS peak_trips", "instant AS peak_at")
    )


def _concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Emit +1 at pickup and -1 at dropoff. Overnight trips restart at midnight so that days are independent."""
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    midnight = trip_date(dropoff).cast(TIMESTAMP_NTZ)
    restart = when((pickup < midnight) & (midnight < dropoff), midnight)
    end = when(midnight < dropoff, dropoff)
    deltas = stack(lit(3), pickup, lit(1), restart, lit(1), end, lit(-1))
    return (
        trips.filter(
            (dropoff > pickup) & (dropoff - pickup <= expr("INTERVAL 24 HOURS"))
        )
        .select("service_type", deltas.alias("instant", "change"))
        .filter("instant IS NOT NULL")
    )


def service_share_by_zone(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Count monthly yellow, green and for-hire pickups per zone in ``locations``, with the for-hire share."""
    counts = {
        f"{service}_trips": count_if(col("service_type") == service)
        for service in (*TAXI_TYPES, "fhv")
    }
    pickup_cols = {name: col(name) for name in ("pickup_datetime", "pu_location_id")}
    return (
        trips.select("service_type", pushdown_barrier(pickup_cols))
        .transform(filter_not_null, "pickup_datetime")
        .groupBy(
            month_start(col("pickup_datetime")).alias("pickup_month"), "pu_location_id"
        )
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            (counts["fhv_trips"] / F.count("*")).alias("fhv_share"),
        )
        .transform(join_location, locations, "pu_location_id", pickup_zone="zone")
        .select("pickup_month", "pu_location_id", "pickup_zone", *counts, "fhv_share")
    )


def fhv_base_activity(staged_fhv: DataFrame) -> DataFrame:
    """Aggregate trips, active days, shared rides and use of other bases' vehicles per dispatching base and month.

    Active days are tracked in a bitmask. A distinct count of days alongside the distinct count of
    partner bases would make Spark expand every trip into one row per distinct aggregate.
    """
    normalized_cols = {
        "pickup": col("pickup_datetime"),
        "base_num": normalize_base_number(col("dispatching_base_num")),
        "owner": normalize_base_number(col("affiliated_base_number")),
    }
    pickup = col("pickup")
    trip_count = col("trips")
    return (
        staged_fhv.select("sr_flag", pushdown_barrier(normalized_cols))
        .transform(filter_not_null, "base_num", "pickup")
        .groupBy(
            "base_num",
            month_start(pickup).alias("pickup_month"),
            expr("nullif(owner, base_num) AS partner"),
        )
        .agg(
            F.count("*").alias("trips"),
            expr("bit_or(shiftleft(1L, day(pickup))) AS days"),
            count_if(col("sr_flag") >= 1).alias("shared"),
        )
        .groupBy("base_num", "pickup_month")
        .agg(
            F.sum(trip_count).alias("trip_count"),
            bit_count(bit_or("days")).cast("bigint").alias("active_days"),
            F.sum("shared").alias("shared_trips"),
            F.sum(when(isnotnull("partner"), trip_count).otherwise(0)).alias(
                "borrowed_trips"
            ),
            F.count("partner").alias("partner_bases"),
        )
    )
