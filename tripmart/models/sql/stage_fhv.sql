SELECT dispatching_base_num, times[1] AS pickup_datetime, times[2] AS dropoff_datetime,
       wholes[1] AS pu_location_id, wholes[2] AS do_location_id, wholes[3] AS sr_flag, affiliated_base_number
FROM (
    SELECT dispatching_base_num, affiliated_base_number,
           [
               CASE WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})? *')
                         AND trim(text) >= '0001'
                    THEN TRY_CAST(trim(text) AS TIMESTAMP) END
               FOR text IN [pickup_datetime, dropoff_datetime]
           ] AS times,
           [
               CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                         AND TRY_CAST(text AS DOUBLE) = floor(TRY_CAST(text AS DOUBLE))
                    THEN TRY_CAST(text AS BIGINT) END
               FOR text IN [pulocationid, dolocationid, sr_flag]
           ] AS wholes
    FROM fhv_tripdata
)
