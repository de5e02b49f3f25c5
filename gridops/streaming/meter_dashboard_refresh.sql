-- uses: all_readings, meter_paths
SELECT service_class, feeder_name, count(DISTINCT m.meter_id) AS meter_count,
       meter_count - count(DISTINCT m.meter_id) FILTER (event_time >= TIMESTAMPTZ '2024-06-01 01:08:00Z')
           AS unresponsive_meter_count,
       round(sum(energy_delivered_kwh), 2) AS energy_delivered_kwh, round(sum(energy_net_kwh), 2) AS energy_net_kwh,
       min(frequency_hz) AS min_frequency_hz, max(frequency_hz) AS max_frequency_hz
FROM meter_paths m
LEFT JOIN all_readings r
  ON r.meter_id = m.meter_id
 AND event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:10:00Z' AND TIMESTAMPTZ '2024-06-01 01:10:00Z'
GROUP BY service_class, feeder_name
