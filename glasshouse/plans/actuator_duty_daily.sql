-- Per device and day, the share of readings with a recorded fan, pump and lamp state that are on.
WITH d AS (
    SELECT DISTINCT device_id, idx, CAST(created_at AS DATE) AS day, sysfan, wpump, led
    FROM readings WHERE created_at IS NOT NULL
)
SELECT device_id, day, count(*) AS reading_count,
       count(*) FILTER (WHERE sysfan) / count(sysfan) AS fan_on_share,
       count(*) FILTER (WHERE wpump) / count(wpump) AS pump_on_share,
       count(*) FILTER (WHERE led) / count(led) AS lamp_on_share
FROM d GROUP BY device_id, day
