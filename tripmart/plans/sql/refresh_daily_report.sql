-- uses: staged_before_cutoff, daily_trips_report
SELECT * FROM daily_trips_report WHERE trip_date >= '2022-03-01' AND trip_date < '2022-06-01'
UNION ALL
SELECT pickup_datetime::DATE, taxi_type, coalesce(payment_type::VARCHAR, 'unknown'), count(*),
       sum(passenger_count)::BIGINT, sum(trip_distance), sum(fare_amount), sum(tip_amount),
       sum(fare_amount + tip_amount), avg(fare_amount), avg(trip_distance), avg(passenger_count)
FROM staged_before_cutoff
WHERE pickup_datetime < '2022-03-01' OR pickup_datetime >= '2022-06-01'
GROUP BY 1, 2, 3
