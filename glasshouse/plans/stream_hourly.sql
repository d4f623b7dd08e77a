-- First reading per device of every clock hour that ends at or before the greatest created_at minus 10 minutes.
WITH r AS (SELECT * FROM readings WHERE created_at IS NOT NULL),
lim AS (SELECT max(created_at) - INTERVAL 10 MINUTE AS wm FROM r),
ranked AS (
    SELECT device_id, date_trunc('hour', created_at) AS ws, idx, temperature, humidity, ground1, ground2, created_at,
           row_number() OVER (PARTITION BY device_id, date_trunc('hour', created_at) ORDER BY created_at, idx) AS rn
    FROM r
)
SELECT device_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, idx,
       temperature, humidity, ground1, ground2, created_at
FROM ranked CROSS JOIN lim
WHERE rn = 1 AND ws + INTERVAL 1 HOUR <= wm
