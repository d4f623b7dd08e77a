-- Unbroken sequences of readings with the pump on, split by silences of over 30 minutes.
WITH r AS (
    SELECT DISTINCT device_id, idx, created_at, wpump, ground1, ground2
    FROM readings WHERE created_at IS NOT NULL AND wpump IS NOT NULL
), s AS (
    SELECT *, coalesce(lag(wpump) OVER w AND created_at <= lag(created_at) OVER w + INTERVAL 30 MINUTE, false) AS follows,
           lead(created_at) OVER w AS next_at, lead(wpump) OVER w AS next_on
    FROM r WINDOW w AS (PARTITION BY device_id ORDER BY created_at, idx)
), n AS (
    SELECT *, sum(CASE WHEN wpump AND NOT follows THEN 1 ELSE 0 END) OVER (PARTITION BY device_id ORDER BY created_at, idx) AS run
    FROM s
), f AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, run ORDER BY created_at, idx) AS from_start,
           row_number() OVER (PARTITION BY device_id, run ORDER BY created_at DESC, idx DESC) AS from_end
    FROM n WHERE wpump
)
SELECT device_id, max(idx) FILTER (from_start = 1) AS first_idx, min(created_at) AS started_at, max(created_at) AS last_on_at,
       max(next_at) FILTER (from_end = 1 AND NOT next_on AND next_at <= created_at + INTERVAL 30 MINUTE) AS stopped_at,
       count(*) AS reading_count,
       max(ground1) FILTER (from_start = 1) AS ground1_start, max(ground2) FILTER (from_start = 1) AS ground2_start,
       max(ground1) FILTER (from_end = 1) AS ground1_end, max(ground2) FILTER (from_end = 1) AS ground2_end
FROM f GROUP BY device_id, run
