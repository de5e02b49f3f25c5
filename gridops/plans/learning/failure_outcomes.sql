-- The meters that were working at the cut-off, and whether they failed later.
SELECT meter_id, failure_time IS NOT NULL AS failed
FROM meters
LEFT JOIN (
    SELECT meter_id, min(event_time) AS failure_time FROM meter_alerts WHERE message_type = 'last_gasp' GROUP BY ALL
) USING (meter_id)
WHERE meter_id IN (SELECT meter_id FROM meter_readings WHERE event_time < '2024-05-31 23:00:00Z')
  AND (failure_time < '2024-05-31 23:00:00Z') IS NOT TRUE
