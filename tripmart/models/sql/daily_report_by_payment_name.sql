-- uses: join_payment_names
SELECT pickup_datetime::DATE AS trip_date, taxi_type, payment_type_name,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS total_passengers,
       sum(trip_distance) AS total_distance, sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tips,
       sum(fare_amount + tip_amount) AS total_revenue, total_fare / count(fare_amount) AS avg_fare,
       total_distance / count(trip_distance) AS avg_trip_distance,
       total_passengers / count(passenger_count) AS avg_passengers
FROM join_payment_names
GROUP BY 1, 2, 3
