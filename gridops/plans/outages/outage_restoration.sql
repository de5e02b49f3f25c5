-- uses: outage_gasps
WITH losses AS (
    SELECT outage_id, meter_id, min(event_time) AS lost_time
    FROM outage_gasps WHERE outage_id IS NOT NULL AND event_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z' GROUP BY ALL
)
SELECT outage_id, l.meter_id, lost_time, min(event_time) AS restored_time,
       (epoch_us(coalesce(restored_time, TIMESTAMPTZ '2024-06-01 01:00:00Z')) - epoch_us(lost_time)) / 6e7
           AS minutes_out
FROM losses l
LEFT JOIN meter_readings r
  ON r.meter_id = l.meter_id AND NOT power_outage
 AND event_time > lost_time AND event_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z'
GROUP BY outage_id, l.meter_id, lost_time
