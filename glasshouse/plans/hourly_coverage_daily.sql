-- Hours with at least one reading per device and day, over every day between the least and greatest reading date.
WITH devices AS (SELECT DISTINCT device_id FROM readings),
bounds AS (SELECT min(CAST(created_at AS DATE)) AS lo, max(CAST(created_at AS DATE)) AS hi FROM readings),
days AS (SELECT CAST(d AS DATE) AS day FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) t(d)),
hours AS (
    SELECT device_id, CAST(created_at AS DATE) AS day, count(DISTINCT hour(created_at)) AS n
    FROM readings WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT s.device_id, s.day, CAST(coalesce(h.n, 0) AS INTEGER) AS hours_covered
FROM (SELECT device_id, day FROM devices CROSS JOIN days) s
LEFT JOIN hours h ON h.device_id = s.device_id AND h.day = s.day
