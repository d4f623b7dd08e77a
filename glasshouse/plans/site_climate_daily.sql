-- Measures of all nodes by site and day; values that are no finite number are left out.
WITH r AS (
    SELECT device_id, CAST(created_at AS DATE) AS day, temperature, humidity, ground1, ground2
    FROM (SELECT DISTINCT * FROM readings WHERE created_at IS NOT NULL)
    UNION ALL
    SELECT device_id, CAST(time AS DATE), temperature, humidity, ground1, ground2
    FROM (SELECT DISTINCT * FROM legacy_readings WHERE time IS NOT NULL)
)
SELECT site, day, count(DISTINCT r.device_id) AS node_count, count(*) AS reading_count,
       min(temperature) FILTER (isfinite(temperature)) AS temperature_min,
       avg(temperature) FILTER (isfinite(temperature)) AS temperature_mean,
       max(temperature) FILTER (isfinite(temperature)) AS temperature_max,
       min(humidity) FILTER (isfinite(humidity)) AS humidity_min,
       avg(humidity) FILTER (isfinite(humidity)) AS humidity_mean,
       max(humidity) FILTER (isfinite(humidity)) AS humidity_max,
       min(ground1) AS ground1_min, avg(ground1) AS ground1_mean, max(ground1) AS ground1_max,
       min(ground2) AS ground2_min, avg(ground2) AS ground2_mean, max(ground2) AS ground2_max
FROM r LEFT JOIN devices USING (device_id) GROUP BY site, day
