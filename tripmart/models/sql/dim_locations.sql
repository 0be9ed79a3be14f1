SELECT locationid AS location_id, * EXCLUDE (locationid) FROM taxi_zone_lookup
