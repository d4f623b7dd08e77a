-- Per device and day, readings whose fan or pump state disagrees with the firmware rules.
WITH d AS (
    SELECT DISTINCT device_id, idx, CAST(created_at AS DATE) AS day, sysfan, wpump,
           coalesce(humidity >= 30.0 AND NOT isnan(humidity), false)
           OR coalesce(temperature >= 35.0 AND NOT isnan(temperature), false) AS fan_expected,
           coalesce(ground1 <= 724, false) OR coalesce(ground2 <= 724, false) AS pump_expected
    FROM readings WHERE created_at IS NOT NULL
)
SELECT device_id, day,
       count(*) AS reading_count,
       count(sysfan) AS fan_checked,
       count(*) FILTER (WHERE sysfan <> fan_expected) AS fan_mismatches,
       count(wpump) AS pump_checked,
       count(*) FILTER (WHERE wpump <> pump_expected) AS pump_mismatches
FROM d GROUP BY device_id, day
