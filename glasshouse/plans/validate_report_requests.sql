-- Every report request with its first failed check and its resolved period.
WITH r AS (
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
SELECT request_id, kind_norm, reject_reason IS NULL AS ok, reject_reason,
       CASE WHEN reject_reason IS NULL THEN
            CASE kind_norm WHEN 'hourly' THEN the_day WHEN 'week' THEN week_start WHEN 'month' THEN first_mon END
       END AS period_start,
       CASE WHEN reject_reason IS NULL THEN
            CAST(CASE kind_norm WHEN 'hourly' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN day(last_day(m)) END AS INTEGER)
       END AS period_days
FROM c
