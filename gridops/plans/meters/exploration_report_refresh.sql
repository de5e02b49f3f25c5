-- uses: meter_paths
WITH selected AS (
    SELECT m.meter_id, longitude, latitude, r.* EXCLUDE (meter_id)
    FROM meter_paths m
    LEFT JOIN meter_readings r ON r.meter_id = m.meter_id AND event_time >= TIMESTAMPTZ '2024-05-31 13:00:00Z'
    WHERE service_class IN ('Residential', 'Commercial') AND city <> '' AND feeder_name IS DISTINCT FROM 'Circuit A'
), shown AS (
    SELECT 'card' AS visual, * EXCLUDE (longitude, latitude) FROM selected
    UNION ALL BY NAME
    SELECT 'map' AS visual, * FROM selected
    UNION ALL BY NAME
    SELECT 'trend' AS visual, date_trunc('minute', event_time) AS minute_start, * EXCLUDE (longitude, latitude)
    FROM selected WHERE event_time IS NOT NULL
    UNION ALL BY NAME
    SELECT 'card' AS visual
)
SELECT visual, minute_start, longitude, latitude, count(DISTINCT meter_id) AS meter_count,
       sum(energy_net_kwh) AS energy_net_kwh, min(frequency_hz) AS min_frequency_hz,
       max(frequency_hz) AS max_frequency_hz, avg(thd_voltage_percent) AS avg_thd_voltage_percent,
       avg(thd_current_percent) AS avg_thd_current_percent
FROM shown GROUP BY visual, minute_start, longitude, latitude
