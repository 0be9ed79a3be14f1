-- uses: union_trips
SELECT service_type, payment_type, count(*) AS violations
FROM union_trips
WHERE payment_type NOT BETWEEN 1 AND 5
GROUP BY ALL
