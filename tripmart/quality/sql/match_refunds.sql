-- uses: all_trips
SELECT service_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       abs(total_amount) AS amount, count(*) FILTER (total_amount < 0) AS refund_rows,
       count(*) FILTER (total_amount > 0) AS charge_rows, greatest(refund_rows - charge_rows, 0) AS unmatched_refunds
FROM all_trips
WHERE isfinite(total_amount)
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING refund_rows > 0
