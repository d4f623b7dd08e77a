-- Each device's first reading in every hour of 2024-05-16, 24 slots per device.
WITH devices AS (SELECT DISTINCT device_id FROM readings),
slots AS (SELECT device_id, CAST(h AS INTEGER) AS h FROM devices CROSS JOIN range(24) t(h)),
ranked AS (
    SELECT device_id, hour(created_at) AS h, temperature, humidity, ground1, ground2, created_at,
           row_number() OVER (PARTITION BY device_id, hour(created_at) ORDER BY created_at, idx) AS rn
    FROM readings
    WHERE created_at >= TIMESTAMP '2024-05-16 00:00:00' AND created_at < TIMESTAMP '2024-05-17 00:00:00'
)
SELECT s.device_id,
       lpad(CAST(s.h AS VARCHAR), 2, '0') AS Hour_slot,
       r.temperature AS Hourly_temperature,
       r.humidity AS Hourly_humidity,
       r.ground1 AS Hourly_ground1,
       r.ground2 AS Hourly_ground2,
       r.created_at AS Created_at
FROM slots s
LEFT JOIN ranked r ON r.device_id = s.device_id AND r.h = s.h AND r.rn = 1
