-- Intervals longer than 30 minutes between consecutive readings of each device.
WITH r AS (
    SELECT device_id, created_at,
           lag(created_at) OVER (PARTITION BY device_id ORDER BY created_at, idx) AS prev
    FROM readings WHERE created_at IS NOT NULL
)
SELECT device_id, prev AS gap_start, created_at AS gap_end,
       CAST(date_diff('second', prev, created_at) AS BIGINT) AS gap_seconds
FROM r WHERE prev IS NOT NULL AND date_diff('second', prev, created_at) > 1800
