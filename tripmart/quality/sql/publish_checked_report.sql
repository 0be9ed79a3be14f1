-- uses: daily_trips_report
SELECT trip_date, count(*) AS report_rows,
       count(*) FILTER (
           trip_count <= 0
           OR least(total_passengers, total_distance, total_fare, total_tips, total_revenue, avg_fare,
                    avg_trip_distance, avg_passengers) < -0.000001
       ) AS failing_rows,
       failing_rows = 0 AS published,
       (CASE WHEN published THEN sum(trip_count) ELSE 0 END)::BIGINT AS published_trips
FROM daily_trips_report
GROUP BY trip_date
