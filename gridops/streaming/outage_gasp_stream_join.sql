-- uses: outage_gasps
SELECT alert_id, outage_id, meter_id, outage_type, start_time,
       (epoch_us(event_time) - epoch_us(start_time)) / 1e6 AS delay_seconds
FROM outage_gasps JOIN outage_events USING (outage_id)
WHERE delay_seconds BETWEEN 0 AND 30
