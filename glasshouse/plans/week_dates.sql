-- The seven dates of every week request, null when the week-th Monday is not in the month.
WITH w AS (
    SELECT request_id, year, month, week,
           CASE WHEN year BETWEEN 1900 AND 9999 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS m
    FROM report_requests WHERE lower(trim(kind)) = 'week'
),
s AS (
    SELECT request_id,
           CASE WHEN week >= 1
                 AND m + CAST((8 - isodow(m)) % 7 + 7 * (week - 1) AS INTEGER) <= last_day(m)
                THEN CAST(m + CAST((8 - isodow(m)) % 7 + 7 * (week - 1) AS INTEGER) AS DATE) END AS start
    FROM w
)
SELECT request_id, CAST(p AS INTEGER) AS position,
       strftime(start + CAST(p AS INTEGER), '%Y-%m-%d') AS created_at
FROM s CROSS JOIN range(7) t(p)
