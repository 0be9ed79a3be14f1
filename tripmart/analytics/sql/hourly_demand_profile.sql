-- uses: fct_trips
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pu_location_id) AS zone_share,
       row_number() OVER (PARTITION BY pu_location_id ORDER BY trip_count DESC, iso_weekday, pickup_hour) = 1
           AS is_peak
FROM (
    SELECT pu_location_id, isodow(pickup_datetime)::INTEGER AS iso_weekday,
           hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count
    FROM fct_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
