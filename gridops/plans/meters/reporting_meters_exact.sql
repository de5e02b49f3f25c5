-- The exact number of meters that reported within each look-back.
SELECT look_back_minutes, firmware_version, count(*) AS reading_count, count(DISTINCT meter_id) AS meters
FROM meter_readings, unnest([1, 5, 15, 30, 60, 120, 180, 360, 720, 1440]) spans(look_back_minutes)
WHERE TIMESTAMPTZ '2024-06-01 01:00:00Z' BETWEEN event_time AND event_time + to_minutes(look_back_minutes)
GROUP BY ALL
