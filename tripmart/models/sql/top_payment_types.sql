-- uses: stage_trips
SELECT coalesce(payment_type::VARCHAR, 'unknown') AS payment_type_name, count(*) AS trip_count,
       row_number() OVER (ORDER BY trip_count DESC, payment_type_name)::INTEGER AS place
FROM stage_trips
GROUP BY 1
QUALIFY place <= 10
