-- The fan under every setting: the last reading that decided tells whether it runs.
WITH r AS (
    SELECT DISTINCT device_id, idx, created_at,
           CASE WHEN humidity IS NULL OR isnan(humidity) THEN '-inf'::DOUBLE ELSE humidity END AS h,
           CASE WHEN temperature IS NULL OR isnan(temperature) THEN '-inf'::DOUBLE ELSE temperature END AS t
    FROM readings WHERE created_at IS NOT NULL
), d AS (
    SELECT *, CASE WHEN h >= hl OR t >= tl THEN 1 WHEN h < hl - m AND t < tl - m THEN 0 END AS decided
    FROM r, (VALUES (30.0::DOUBLE), (50), (70), (90)) a(hl), (VALUES (25.0::DOUBLE), (30), (35)) b(tl), (VALUES (0.0::DOUBLE), (2)) c(m)
), s AS (
    SELECT *, coalesce(last_value(decided IGNORE NULLS) OVER (
        PARTITION BY device_id, hl, tl, m ORDER BY created_at, idx ROWS UNBOUNDED PRECEDING), 0) AS fan
    FROM d
), n AS (
    SELECT *, coalesce(lag(fan) OVER w, 0) AS before,
           least(epoch_us(lead(created_at) OVER w) - epoch_us(created_at), 1800000000) AS lasted,
           lead(created_at) OVER w IS NULL AS final
    FROM s WINDOW w AS (PARTITION BY device_id, hl, tl, m ORDER BY created_at, idx)
)
SELECT device_id, hl AS humidity_limit, tl AS temperature_limit, m AS margin, count(*) AS reading_count,
       sum(fan) AS on_count, sum(CASE WHEN fan <> before THEN 1 ELSE 0 END) AS switch_count,
       sum(CASE WHEN final THEN 0 ELSE fan * lasted END) / 3600000000 AS on_hours
FROM n GROUP BY device_id, hl, tl, m
