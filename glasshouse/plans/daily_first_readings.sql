-- Each device's first reading, by (created_at, idx), of every day that has readings.
SELECT device_id, day, idx, temperature, humidity, ground1, ground2, created_at
FROM (
    SELECT device_id, CAST(created_at AS DATE) AS day, idx, temperature, humidity, ground1, ground2, created_at,
           row_number() OVER (PARTITION BY device_id, CAST(created_at AS DATE) ORDER BY created_at, idx) AS rn
    FROM readings WHERE created_at IS NOT NULL
) WHERE rn = 1
