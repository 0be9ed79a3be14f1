-- uses: clean_trips
WITH RECURSIVE versions AS (
    SELECT pu_location_id, do_location_id, pickup_datetime, dropoff_datetime, total_amount,
           count(*) AS copies, max(extracted_at) AS newest,
           row_number() OVER (
               ORDER BY pu_location_id, do_location_id, pickup_datetime, dropoff_datetime, total_amount
           ) AS id
    FROM clean_trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND isfinite(total_amount)
    GROUP BY 1, 2, 3, 4, 5
), links AS (
    SELECT one.id AS here, other.id AS there
    FROM versions AS one
    JOIN versions AS other USING (pu_location_id, do_location_id)
    WHERE (one.pickup_datetime = other.pickup_datetime)::INTEGER
        + (one.dropoff_datetime = other.dropoff_datetime)::INTEGER
        + (one.total_amount = other.total_amount)::INTEGER >= 2
), reached (id, here) AS (
    SELECT id, id FROM versions
    UNION
    SELECT id, there FROM reached JOIN links USING (here)
)
SELECT smallest.* EXCLUDE (copies, newest, id), count(*) AS version_count,
       sum(member.copies)::BIGINT AS row_count, max(member.newest) AS last_extracted_at
FROM (SELECT id, min(here) AS trip FROM reached GROUP BY id) AS membership
JOIN versions AS member ON member.id = membership.id
JOIN versions AS smallest ON smallest.id = membership.trip
GROUP BY ALL
