-- Every ingested row with the staging columns, whether or not it has a pickup time.
SELECT ints[1] AS vendor_id, coalesce(times[1], times[2]) AS pickup_datetime,
       coalesce(times[3], times[4]) AS dropoff_datetime, ints[2] AS passenger_count, trip_distance,
       ints[3] AS ratecode_id, store_and_fwd_flag, ints[4] AS pu_location_id, ints[5] AS do_location_id,
       ints[6] AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, extracted_at, _source_url, taxi_type
FROM (
    SELECT *,
           [
               CASE WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})? *')
                         AND trim(text) >= '0001'
                    THEN TRY_CAST(trim(text) AS TIMESTAMP) END
               FOR text IN [tpep_pickup_datetime, lpep_pickup_datetime, tpep_dropoff_datetime, lpep_dropoff_datetime]
           ] AS times,
           [
               TRY_CAST(TRY_CAST(number AS BIGINT) AS INTEGER)
               FOR number IN [vendor_id, passenger_count, ratecode_id, pu_location_id, do_location_id, payment_type]
           ] AS ints
    FROM ingested_trips
)
