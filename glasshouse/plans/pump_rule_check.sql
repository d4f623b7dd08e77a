-- Expected pump state (either stored soil value <= 724, null false) per distinct reading.
SELECT device_id, idx, created_at, wpump, pump_expected, wpump = pump_expected AS pump_agrees
FROM (
    SELECT DISTINCT device_id, idx, created_at, wpump,
           coalesce(ground1 <= 724, false) OR coalesce(ground2 <= 724, false) AS pump_expected
    FROM readings
)
