SELECT vehicle_id, if(vehicle_id LIKE '%20%', 'Fleet A', 'Fleet B') AS fleet_id, max(event_time) AS last_seen,
       last_seen >= TIMESTAMPTZ '2024-06-01 00:50:00Z' AS is_recent, count(DISTINCT journey_id) AS journey_count,
       count(DISTINCT driver_id[1]) AS driver_count
FROM vehicle_telemetry
GROUP BY vehicle_id
ORDER BY vehicle_id DESC
