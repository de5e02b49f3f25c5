-- uses: outage_signals
WITH signals AS (
    SELECT s.meter_id, s.event_time, min(r.event_time) AS restored_time
    FROM outage_signals s
    LEFT JOIN meter_readings r
      ON r.meter_id = s.meter_id AND NOT power_outage
     AND r.event_time > s.event_time AND r.event_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z'
    WHERE s.event_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z'
    GROUP BY ALL
)
SELECT meter_id, min(event_time) AS lost_time, restored_time,
       (epoch_us(coalesce(restored_time, TIMESTAMPTZ '2024-06-01 01:00:00Z')) - epoch_us(lost_time)) / 6e7 AS minutes
FROM signals GROUP BY meter_id, restored_time
