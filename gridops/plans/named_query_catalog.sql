-- uses: readings_last_hour
SELECT 'recent_meters(5)' AS call_text, meter_id AS entity_id, max(event_time) AS last_time
FROM readings_last_hour WHERE event_time >= TIMESTAMPTZ '2024-06-01 00:55:00Z' GROUP BY meter_id
UNION ALL
SELECT 'recent_meters(60)', meter_id, max(event_time) FROM readings_last_hour GROUP BY meter_id
UNION ALL
SELECT 'silent_meters(60)', meter_id, NULL FROM meters WHERE meter_id NOT IN (SELECT meter_id FROM readings_last_hour)
UNION ALL
SELECT 'latest_reading()', meter_id, max(event_time) FROM meter_readings GROUP BY meter_id
UNION ALL
SELECT 'recent_vehicles(10)', vehicle_id, max(event_time) FROM vehicle_telemetry
WHERE event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:50:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z' GROUP BY vehicle_id
