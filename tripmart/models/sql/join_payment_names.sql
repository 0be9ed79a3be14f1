-- uses: stage_trips
SELECT stage_trips.*, coalesce(payment_type_name, 'unknown') AS payment_type_name
FROM stage_trips
LEFT JOIN payment_lookup ON payment_type_id = payment_type
