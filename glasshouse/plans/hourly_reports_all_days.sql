-- The hourly report for every device and every day between the least and greatest reading date.
WITH devices AS (SELECT DISTINCT device_id FROM readings),
bounds AS (SELECT min(CAST(created_at AS DATE)) AS lo, max(CAST(created_at AS DATE)) AS hi FROM readings),
days AS (SELECT CAST(d AS DATE) AS day FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) t(d)),
slots AS (SELECT device_id, day, CAST(h AS INTEGER) AS h FROM devices CROSS JOIN days CROSS JOIN range(24) t(h)),
ranked AS (
    SELECT device_id, CAST(created_at AS DATE) AS day, hour(created_at) AS h,
           temperature, humidity, ground1, ground2, created_at,
           row_number() OVER (PARTITION BY device_id, CAST(created_at AS DATE), hour(created_at)
                              ORDER BY created_at, idx) AS rn
    FROM readings WHERE created_at IS NOT NULL
)
SELECT s.device_id, s.day,
       lpad(CAST(s.h AS VARCHAR), 2, '0') AS Hour_slot,
       r.temperature AS Hourly_temperature,
       r.humidity AS Hourly_humidity,
       r.ground1 AS Hourly_ground1,
       r.ground2 AS Hourly_ground2,
       r.created_at AS Created_at
FROM slots s
LEFT JOIN ranked r ON r.device_id = s.device_id AND r.day = s.day AND r.h = s.h AND r.rn = 1
