-- Rows of every valid report request, for its device or for every device in readings.
WITH valid AS (
SELECT * FROM (WITH r AS (
    SELECT *, lower(trim(kind)) AS kind_norm,
           CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
                CAST(split_part(day, '-', 1) AS INTEGER) END AS dy,
           CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
                CAST(split_part(day, '-', 2) AS INTEGER) END AS dm,
           CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
                CAST(split_part(day, '-', 3) AS INTEGER) END AS dd,
           CASE WHEN year BETWEEN 1900 AND 9999 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS m
    FROM report_requests
),
p AS (
    SELECT *,
           CASE WHEN dy >= 1900 AND dm BETWEEN 1 AND 12 AND dd >= 1
                 AND dd <= day(last_day(make_date(dy, dm, 1))) THEN make_date(dy, dm, dd) END AS the_day,
           CAST(m + CAST((8 - isodow(m)) % 7 AS INTEGER) AS DATE) AS first_mon
    FROM r
),
c AS (
    SELECT *,
           CASE WHEN week >= 1 AND first_mon + CAST(7 * (week - 1) AS INTEGER) <= last_day(m)
                THEN CAST(first_mon + CAST(7 * (week - 1) AS INTEGER) AS DATE) END AS week_start,
           CASE
               WHEN kind_norm NOT IN ('latest', 'first100', 'hourly', 'week', 'month') THEN 'kind'
               WHEN kind_norm = 'hourly' AND the_day IS NULL THEN 'day'
               WHEN kind_norm IN ('week', 'month') AND NOT coalesce(year BETWEEN 1900 AND 9999, false) THEN 'year'
               WHEN kind_norm IN ('week', 'month') AND NOT coalesce(month BETWEEN 1 AND 12, false) THEN 'month'
               WHEN kind_norm = 'week' AND NOT coalesce(week BETWEEN 1 AND 5, false) THEN 'week'
               WHEN kind_norm = 'week'
                    AND first_mon + CAST(7 * (week - 1) AS INTEGER) > last_day(m) THEN 'no_such_week'
           END AS reject_reason
    FROM p
)
SELECT request_id, device_id, kind_norm, reject_reason IS NULL AS ok, reject_reason,
       CASE WHEN reject_reason IS NULL THEN
            CASE kind_norm WHEN 'hourly' THEN the_day WHEN 'week' THEN week_start WHEN 'month' THEN first_mon END
       END AS period_start,
       CASE WHEN reject_reason IS NULL THEN
            CAST(CASE kind_norm WHEN 'hourly' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN day(last_day(m)) END AS INTEGER)
       END AS period_days
FROM c
) WHERE ok),
devices AS (SELECT DISTINCT device_id FROM readings),
scoped AS (
    SELECT request_id, device_id, kind_norm, period_start, period_days FROM valid WHERE device_id IS NOT NULL
    UNION ALL
    SELECT v.request_id, d.device_id, v.kind_norm, v.period_start, v.period_days
    FROM valid v CROSS JOIN devices d WHERE v.device_id IS NULL
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY created_at DESC, idx DESC) AS rn
        FROM readings WHERE created_at IS NOT NULL) WHERE rn = 1
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY idx) - 1 AS pos
    FROM (SELECT DISTINCT device_id, idx, temperature, humidity, ground1, ground2, created_at FROM readings)
),
hourly_picks AS (
    SELECT * FROM (
        SELECT device_id, CAST(created_at AS DATE) AS day, hour(created_at) AS h,
               temperature, humidity, ground1, ground2, created_at,
               row_number() OVER (PARTITION BY device_id, CAST(created_at AS DATE), hour(created_at)
                                  ORDER BY created_at, idx) AS rn
        FROM readings WHERE created_at IS NOT NULL) WHERE rn = 1
),
daily_picks AS (
    SELECT * FROM (
        SELECT device_id, CAST(created_at AS DATE) AS day, temperature, humidity, ground1, ground2, created_at,
               row_number() OVER (PARTITION BY device_id, CAST(created_at AS DATE) ORDER BY created_at, idx) AS rn
        FROM readings WHERE created_at IS NOT NULL) WHERE rn = 1
)
SELECT s.request_id, s.device_id, 0 AS slot, l.temperature, l.humidity, l.ground1, l.ground2, l.created_at,
       CAST(l.sysfan AS INTEGER) AS sysfan, CAST(l.wpump AS INTEGER) AS wpump, CAST(l.led AS INTEGER) AS led
FROM scoped s JOIN latest l ON l.device_id = s.device_id WHERE s.kind_norm = 'latest'
UNION ALL
SELECT s.request_id, s.device_id, CAST(f.pos AS INTEGER), f.temperature, f.humidity, f.ground1, f.ground2,
       f.created_at, NULL, NULL, NULL
FROM scoped s JOIN firsts f ON f.device_id = s.device_id WHERE s.kind_norm = 'first100' AND f.pos < 100
UNION ALL
SELECT s.request_id, s.device_id, CAST(t.h AS INTEGER), p.temperature, p.humidity, p.ground1, p.ground2,
       p.created_at, NULL, NULL, NULL
FROM scoped s CROSS JOIN range(24) t(h)
LEFT JOIN hourly_picks p ON p.device_id = s.device_id AND p.day = s.period_start AND p.h = t.h
WHERE s.kind_norm = 'hourly'
UNION ALL
SELECT s.request_id, s.device_id, CAST(t.i AS INTEGER), p.temperature, p.humidity, p.ground1, p.ground2,
       coalesce(p.created_at, CAST(CAST(s.period_start + CAST(t.i AS INTEGER) AS DATE) AS TIMESTAMP)),
       NULL, NULL, NULL
FROM scoped s CROSS JOIN range(31) t(i)
LEFT JOIN daily_picks p ON p.device_id = s.device_id AND p.day = CAST(s.period_start + CAST(t.i AS INTEGER) AS DATE)
WHERE s.kind_norm IN ('week', 'month') AND t.i < s.period_days
