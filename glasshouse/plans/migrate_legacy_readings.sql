-- Complete rows of the old table, numbered after each device's greatest idx.
WITH l AS (
    SELECT DISTINCT * FROM legacy_readings
    WHERE time IS NOT NULL AND ground1 IS NOT NULL AND ground2 IS NOT NULL AND humidity IS NOT NULL AND temperature IS NOT NULL
), o AS (SELECT device_id, max(idx) AS greatest FROM readings GROUP BY device_id)
SELECT device_id,
       coalesce(greatest, 0) + row_number() OVER (PARTITION BY device_id ORDER BY time, ground1, ground2, humidity, temperature) AS idx,
       CAST(NULL AS BOOLEAN) AS is_run, CAST(NULL AS BOOLEAN) AS sysfan, CAST(NULL AS BOOLEAN) AS wpump, CAST(NULL AS BOOLEAN) AS led,
       CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity, CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
       ground1, ground2, CAST(date_trunc('second', time) AS TIMESTAMP) AS created_at, CAST(date_trunc('second', time) AS TIMESTAMP) AS updated_at,
       CAST(NULL AS TIMESTAMP) AS deleted_at, CAST(time AS DATE) AS reading_date
FROM l LEFT JOIN o USING (device_id)
