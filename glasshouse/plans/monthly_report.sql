-- May 2024 from its first Monday (2024-05-06) for 31 days: each device's first reading per day, empty days filled with midnight.
WITH devices AS (SELECT DISTINCT device_id FROM readings),
days AS (SELECT CAST(DATE '2024-05-06' + CAST(i AS INTEGER) AS DATE) AS day FROM range(31) t(i)),
spine AS (SELECT device_id, day FROM devices CROSS JOIN days),
daily AS (
    SELECT device_id, CAST(created_at AS DATE) AS day, temperature, humidity, ground1, ground2, created_at,
           row_number() OVER (PARTITION BY device_id, CAST(created_at AS DATE) ORDER BY created_at, idx) AS rn
    FROM readings WHERE created_at IS NOT NULL
)
SELECT s.device_id, s.day, d.temperature, d.humidity, d.ground1, d.ground2,
       coalesce(d.created_at, CAST(s.day AS TIMESTAMP)) AS created_at
FROM spine s LEFT JOIN daily d ON d.device_id = s.device_id AND d.day = s.day AND d.rn = 1
