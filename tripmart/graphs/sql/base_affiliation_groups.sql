-- uses: base_dispatches
WITH RECURSIVE links AS (
    SELECT base_num AS here, affiliated_base AS there FROM base_dispatches
    UNION
    SELECT affiliated_base, base_num FROM base_dispatches
), reached (base_num, here) AS (
    SELECT here, here FROM links WHERE here IS NOT NULL
    UNION
    SELECT base_num, there FROM reached JOIN links USING (here) WHERE there IS NOT NULL
)
SELECT base_num, min(here) AS group_base, count(*) AS group_size, coalesce(sum(trips), 0)::BIGINT AS group_trips
FROM reached
LEFT JOIN (SELECT base_num AS here, count(*) AS trips FROM base_dispatches GROUP BY ALL) USING (here)
GROUP BY base_num
