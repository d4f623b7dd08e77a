-- Readings whose flags, measures and timestamps are all present.
SELECT * FROM readings
WHERE sysfan IS NOT NULL AND wpump IS NOT NULL AND led IS NOT NULL
  AND humidity IS NOT NULL AND temperature IS NOT NULL
  AND ground1 IS NOT NULL AND ground2 IS NOT NULL
  AND created_at IS NOT NULL AND updated_at IS NOT NULL
