-- For-hire trips with clean base numbers.
-- uses: stage_fhv
SELECT bases[1] AS base_num, bases[2] AS affiliated_base, pickup_datetime, sr_flag
FROM (
    SELECT *, [
        nullif(translate(trim(text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
        FOR text IN [dispatching_base_num, affiliated_base_number]
    ] AS bases
    FROM stage_fhv
)
