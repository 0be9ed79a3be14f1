-- uses: all_services
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, pu_location_id, zone AS pickup_zone,
       count(*) FILTER (service_type = 'yellow') AS yellow_trips,
       count(*) FILTER (service_type = 'green') AS green_trips,
       count(*) FILTER (service_type = 'fhv') AS fhv_trips, fhv_trips / count(*) AS fhv_share
FROM all_services
JOIN taxi_zone_lookup ON locationid = pu_location_id
WHERE pickup_datetime IS NOT NULL AND (vendor_id IS NOT NULL OR service_type = 'fhv')
GROUP BY 1, 2, 3
