WITH counted AS (
    SELECT DISTINCT ON (meter_id, event_time) * FROM meter_readings
    WHERE meter_id IN (SELECT meter_id FROM meters) AND energy_net_kwh IS NOT NULL AND interval_minutes > 0
      AND event_time BETWEEN enqueued_time - INTERVAL 24 HOUR AND enqueued_time + INTERVAL 10 MINUTE
    ORDER BY reading_id DESC
), occupied AS (
    SELECT meter_id, floor(epoch(event_time) / 3600)::BIGINT AS hour_number, count(*) AS readings,
           sum(energy_net_kwh) AS measured, sum(interval_minutes) AS covered, measured * 60 / covered AS energy
    FROM counted GROUP BY meter_id, hour_number
), all_hours AS (
    SELECT meter_id, unnest(generate_series(min(hour_number), max(hour_number))) AS hour_number
    FROM occupied GROUP BY meter_id
)
SELECT h.meter_id, to_timestamp(3600 * h.hour_number) AS hour_start, coalesce(own.readings, 0) AS reading_count,
       coalesce(own.measured, 0) AS measured_kwh, coalesce(own.covered, 0) AS covered_minutes,
       coalesce(own.energy, a.energy + (b.energy - a.energy) * (h.hour_number - a.hour_number)
                                                             / (b.hour_number - a.hour_number)) AS energy_kwh,
       CASE WHEN own.readings IS NULL THEN 'estimated' WHEN abs(own.covered - 60) <= 1e-6 THEN 'measured'
            ELSE 'scaled' END AS quality
FROM all_hours h
LEFT JOIN occupied own ON own.meter_id = h.meter_id AND own.hour_number = h.hour_number
ASOF JOIN occupied a ON a.meter_id = h.meter_id AND h.hour_number >= a.hour_number
ASOF JOIN occupied b ON b.meter_id = h.meter_id AND h.hour_number <= b.hour_number
