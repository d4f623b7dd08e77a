-- Each distinct reading rendered as a frame line; null items are left out.
SELECT DISTINCT device_id, idx, created_at,
       concat_ws(', ',
           CASE WHEN is_run IS NOT NULL THEN 'IsRun: ' || CAST(is_run AS INTEGER) END,
           CASE WHEN sysfan IS NOT NULL THEN 'SYSFAN: ' || CAST(sysfan AS INTEGER) END,
           CASE WHEN wpump IS NOT NULL THEN 'WPUMP: ' || CAST(wpump AS INTEGER) END,
           CASE WHEN led IS NOT NULL THEN 'LED: ' || CAST(led AS INTEGER) END,
           CASE WHEN humidity IS NOT NULL THEN printf('Humidity: %.2f %%', humidity) END,
           CASE WHEN temperature IS NOT NULL THEN printf('Temperature: %.2f *C', temperature) END,
           CASE WHEN ground1 IS NOT NULL THEN 'Ground1: ' || ground1 END,
           CASE WHEN ground2 IS NOT NULL THEN 'Ground2: ' || ground2 END) AS line
FROM readings
