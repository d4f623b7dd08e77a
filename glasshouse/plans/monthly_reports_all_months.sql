-- Monthly reports, from each covered month's first Monday for the month's length, for every device.
WITH devices AS (SELECT DISTINCT device_id FROM readings),
bounds AS (SELECT date_trunc('month', min(CAST(created_at AS DATE))) AS lo,
                  date_trunc('month', max(CAST(created_at AS DATE))) AS hi FROM readings),
months AS (SELECT CAST(m AS DATE) AS m FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH) t(m)),
periods AS (
    SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
           CAST(m + CAST((8 - isodow(m)) % 7 AS INTEGER) AS DATE) AS start, day(last_day(m)) AS days
    FROM months
),
spine AS (
    SELECT device_id, year, month, CAST(start + CAST(i AS INTEGER) AS DATE) AS day
    FROM devices CROSS JOIN periods CROSS JOIN range(31) t(i)
    WHERE i < days
),
daily AS (
    SELECT device_id, CAST(created_at AS DATE) AS day, temperature, humidity, ground1, ground2, created_at,
           row_number() OVER (PARTITION BY device_id, CAST(created_at AS DATE) ORDER BY created_at, idx) AS rn
    FROM readings WHERE created_at IS NOT NULL
)
SELECT s.device_id, s.year, s.month, s.day, d.temperature, d.humidity, d.ground1, d.ground2,
       coalesce(d.created_at, CAST(s.day AS TIMESTAMP)) AS created_at
FROM spine s LEFT JOIN daily d ON d.device_id = s.device_id AND d.day = s.day AND d.rn = 1
