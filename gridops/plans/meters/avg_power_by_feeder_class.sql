-- uses: meter_paths
SELECT feeder_id, service_class, avg(active_power_kw) AS avg_power_kw, count(*) AS reading_count,
       count(DISTINCT meter_id) AS meter_count
FROM meter_readings JOIN meter_paths USING (meter_id)
WHERE event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:30:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
GROUP BY ALL
