-- Each device's reading with the greatest (created_at, idx), flags as 0/1.
SELECT device_id,
       temperature AS latest_temperature, humidity AS latest_humidity,
       ground1 AS latest_ground1, ground2 AS latest_ground2,
       CAST(sysfan AS INTEGER) AS latest_sysfan, CAST(wpump AS INTEGER) AS latest_wpump,
       CAST(led AS INTEGER) AS latest_led, created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY created_at DESC, idx DESC) AS rn
    FROM readings WHERE created_at IS NOT NULL
) WHERE rn = 1
