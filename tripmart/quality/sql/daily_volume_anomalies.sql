-- uses: all_trips
SELECT *, CASE WHEN trip_count = 0 THEN 'missing'
               WHEN trip_count < baseline / 2 THEN 'low'
               WHEN trip_count > baseline * 2 THEN 'high'
               ELSE 'normal' END AS status
FROM (
    SELECT service_type, pickup_date, count(pickup_datetime) AS trip_count,
           CASE WHEN pickup_date >= '2019-01-29' THEN avg(trip_count) OVER (
               PARTITION BY service_type, isodow(pickup_date) ORDER BY pickup_date
               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
           ) END AS baseline
    FROM (
        SELECT unnest(['yellow', 'green']) AS service_type, midnight::DATE AS pickup_date
        FROM generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY) AS calendar (midnight)
    )
    LEFT JOIN (SELECT *, pickup_datetime::DATE AS pickup_date FROM all_trips) USING (service_type, pickup_date)
    GROUP BY service_type, pickup_date
)
