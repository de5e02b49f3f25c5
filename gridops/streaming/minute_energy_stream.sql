-- uses: timely_readings, meter_paths
SELECT feeder_id, date_trunc('minute', event_time) AS minute_start, count(*) AS reading_count,
       sum(energy_net_kwh) AS energy_net_kwh, avg(active_power_kw) AS avg_power_kw,
       min(frequency_hz) AS min_frequency_hz, max(frequency_hz) AS max_frequency_hz
FROM timely_readings LEFT JOIN meter_paths USING (meter_id)
GROUP BY ALL
