-- Each device's 100 readings with the least idx, numbered from 0 by ascending idx.
WITH d AS (SELECT DISTINCT device_id, idx, temperature, humidity, ground1, ground2, created_at FROM readings),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY idx) - 1 AS pos FROM d)
SELECT device_id, CAST(pos AS INTEGER) AS index,
       temperature AS Date_temperature, humidity AS Date_humidity,
       ground1 AS Date_ground1, ground2 AS Date_ground2, created_at AS Created_at
FROM r WHERE pos < 100
