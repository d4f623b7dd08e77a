-- Expected fan state (humidity >= 30 or temperature >= 35, NaN and null false) per distinct reading.
SELECT device_id, idx, created_at, sysfan, fan_expected, sysfan = fan_expected AS fan_agrees
FROM (
    SELECT DISTINCT device_id, idx, created_at, sysfan,
           coalesce(humidity >= 30.0 AND NOT isnan(humidity), false)
           OR coalesce(temperature >= 35.0 AND NOT isnan(temperature), false) AS fan_expected
    FROM readings
)
