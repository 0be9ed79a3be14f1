-- uses: union_trips
SELECT * EXCLUDE (service_type) FROM union_trips WHERE service_type = 'green'
