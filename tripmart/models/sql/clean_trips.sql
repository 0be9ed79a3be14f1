-- uses: typed_trips
SELECT * FROM typed_trips WHERE pickup_datetime IS NOT NULL
