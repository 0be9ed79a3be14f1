-- uses: clean_trips
WITH fetches AS (
    SELECT _source_url, extracted_at,
           lag(extracted_at) OVER (PARTITION BY _source_url ORDER BY extracted_at) AS previous_extracted_at,
           count(*) AS row_count
    FROM clean_trips
    GROUP BY _source_url, extracted_at
), contents AS (
    SELECT _source_url AS address, extracted_at AS fetched_at,
           (vendor_id, pickup_datetime, pu_location_id, do_location_id, total_amount) AS trip,
           list_sort(list(DISTINCT (dropoff_datetime, passenger_count, trip_distance, ratecode_id, store_and_fwd_flag,
                                    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                                    improvement_surcharge, congestion_surcharge, taxi_type))) AS versions
    FROM clean_trips
    GROUP BY ALL
)
SELECT _source_url, extracted_at, previous_extracted_at, row_count,
       count(*) - count(before.address) AS added_keys,
       (SELECT count(*) FROM contents WHERE address = _source_url AND fetched_at = previous_extracted_at)
           - count(before.address) AS removed_keys,
       count(before.address) FILTER (before.versions IS DISTINCT FROM present.versions) AS changed_keys,
       count(before.address) FILTER (before.versions IS NOT DISTINCT FROM present.versions) AS unchanged_keys
FROM fetches
JOIN contents AS present ON present.address = _source_url AND present.fetched_at = extracted_at
LEFT JOIN contents AS before
    ON before.address = _source_url AND before.fetched_at = previous_extracted_at
    AND before.trip IS NOT DISTINCT FROM present.trip
GROUP BY 1, 2, 3, 4
