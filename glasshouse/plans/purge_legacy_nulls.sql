-- Legacy readings without a null time or measure.
SELECT * FROM legacy_readings
WHERE time IS NOT NULL AND ground1 IS NOT NULL AND ground2 IS NOT NULL
  AND humidity IS NOT NULL AND temperature IS NOT NULL
