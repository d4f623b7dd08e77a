-- Each device's reading with the greatest idx, all stored columns.
SELECT device_id, idx, sysfan, wpump, led, humidity, temperature, ground1, ground2,
       created_at, updated_at, deleted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY idx DESC) AS rn FROM readings
) WHERE rn = 1
