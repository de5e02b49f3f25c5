-- uses: readings_last_hour
SELECT meter_id, sum(energy_delivered_kwh) AS energy_delivered_kwh, sum(energy_net_kwh) AS energy_net_kwh,
       min(frequency_hz) AS min_frequency_hz, max(frequency_hz) AS max_frequency_hz,
       date_diff('minute', max(event_time), TIMESTAMPTZ '2024-06-01 01:00:00Z') AS minutes_since_last,
       minutes_since_last > 2 AS is_unresponsive
FROM readings_last_hour
GROUP BY meter_id
