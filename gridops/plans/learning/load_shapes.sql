-- Each complete meter's average power per hour of the day, scaled to a mean magnitude of 1.
SELECT meter_id, list(power / magnitude ORDER BY hour_of_day) AS load_shape
FROM (
    SELECT meter_id, hour(timezone('UTC', event_time)) AS hour_of_day, avg(active_power_kw) AS power,
           avg(abs(power)) OVER (PARTITION BY meter_id) AS magnitude
    FROM meter_readings
    WHERE active_power_kw IS NOT NULL
      AND event_time >= TIMESTAMPTZ '2024-05-29 23:00:00Z' AND event_time < TIMESTAMPTZ '2024-05-31 23:00:00Z'
    GROUP BY meter_id, hour_of_day
)
WHERE magnitude > 0
GROUP BY meter_id
HAVING count(*) = 24
