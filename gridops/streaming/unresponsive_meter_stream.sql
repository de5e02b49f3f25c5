-- uses: timely_readings
SELECT meter_id, event_time AS last_seen, date_trunc('minute', event_time) + INTERVAL 3 MINUTE AS raised_time,
       lead(event_time) OVER (PARTITION BY meter_id ORDER BY event_time) AS resumed_time
FROM (
    SELECT DISTINCT meter_id, event_time
    FROM timely_readings WHERE interval_minutes = 1 AND event_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z'
)
QUALIFY raised_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z' AND (resumed_time IS NULL OR resumed_time > raised_time)
