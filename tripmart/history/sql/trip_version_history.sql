-- uses: clean_trips
WITH sightings AS (
    SELECT {'vendor_id': vendor_id, 'pickup_datetime': pickup_datetime, 'pu_location_id': pu_location_id,
            'do_location_id': do_location_id, 'total_amount': total_amount} AS trip,
           extracted_at,
           min({'dropoff_datetime': dropoff_datetime, 'passenger_count': passenger_count,
                'payment_type': payment_type, 'tip_amount': tip_amount}) AS tracked
    FROM clean_trips
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY trip ORDER BY extracted_at)
)
SELECT trip.*, (row_number() OVER in_order)::INTEGER AS version_no, tracked.*,
       extracted_at AS valid_from, lead(extracted_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY trip ORDER BY extracted_at)
