-- uses: meter_paths, readings_last_hour
SELECT service_class, feeder_name, count(DISTINCT meter_id) AS meter_count,
       meter_count - count(DISTINCT meter_id) FILTER (event_time >= TIMESTAMPTZ '2024-06-01 00:58:00Z')
           AS unresponsive_meter_count,
       round(sum(energy_delivered_kwh), 2) AS energy_delivered_kwh, round(sum(energy_net_kwh), 2) AS energy_net_kwh,
       min(frequency_hz) AS min_frequency_hz, max(frequency_hz) AS max_frequency_hz
FROM meter_paths LEFT JOIN readings_last_hour USING (meter_id)
GROUP BY service_class, feeder_name
