-- Weekly reports for every device and every week (1-5) whose start, the week-th Monday, lies in a covered month.
WITH devices AS (SELECT DISTINCT device_id FROM readings),
bounds AS (SELECT date_trunc('month', min(CAST(created_at AS DATE))) AS lo,
                  date_trunc('month', max(CAST(created_at AS DATE))) AS hi FROM readings),
months AS (SELECT CAST(m AS DATE) AS m FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH) t(m)),
weeks AS (
    SELECT year(m) AS year, month(m) AS month, CAST(w AS INTEGER) AS week,
           CAST(m + CAST((8 - isodow(m)) % 7 + 7 * (w - 1) AS INTEGER) AS DATE) AS start, m
    FROM months CROSS JOIN range(1, 6) t(w)
),
valid AS (SELECT * FROM weeks WHERE start <= last_day(m)),
spine AS (
    SELECT device_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, week,
           CAST(start + CAST(i AS INTEGER) AS DATE) AS day
    FROM devices CROSS JOIN valid CROSS JOIN range(7) t(i)
),
daily AS (
    SELECT device_id, CAST(created_at AS DATE) AS day, temperature, humidity, ground1, ground2, created_at,
           row_number() OVER (PARTITION BY device_id, CAST(created_at AS DATE) ORDER BY created_at, idx) AS rn
    FROM readings WHERE created_at IS NOT NULL
)
SELECT s.device_id, s.year, s.month, s.week, s.day, d.temperature, d.humidity, d.ground1, d.ground2,
       coalesce(d.created_at, CAST(s.day AS TIMESTAMP)) AS created_at
FROM spine s LEFT JOIN daily d ON d.device_id = s.device_id AND d.day = s.day AND d.rn = 1
