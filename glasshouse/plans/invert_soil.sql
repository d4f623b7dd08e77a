-- Raw soil readings (1024 minus the stored value) per distinct reading.
SELECT DISTINCT device_id, idx, ground1, ground2,
       CAST(1024 - ground1 AS INTEGER) AS raw_ground1, CAST(1024 - ground2 AS INTEGER) AS raw_ground2
FROM readings
