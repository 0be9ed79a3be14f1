-- uses: exact_trips
SELECT * EXCLUDE (congestion_surcharge) FROM exact_trips WHERE vendor_id IS NOT NULL
