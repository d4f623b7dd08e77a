-- Frame-log rows with received_at in farm-local time: UTC-clock devices shifted 9 hours, cut to whole seconds.
SELECT f.device_id, f.seq,
       date_trunc('second', CASE WHEN d.log_clock = 'utc' THEN f.received_at + INTERVAL 9 HOUR
                                 ELSE f.received_at END) AS received_at,
       f.line, f.landed_at
FROM frame_log f LEFT JOIN devices d ON d.device_id = f.device_id
