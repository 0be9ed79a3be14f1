-- uses: staged_before_cutoff, stage_trips
SELECT * FROM staged_before_cutoff
WHERE pickup_datetime < '2022-02-15 12:00:00' OR pickup_datetime >= '2022-05-15 12:00:00'
UNION ALL
SELECT * FROM stage_trips
WHERE pickup_datetime >= '2022-02-15 12:00:00' AND pickup_datetime < '2022-05-15 12:00:00'
