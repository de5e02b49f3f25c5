-- uses: unique_truck_events
SELECT vehicle_id, journey_id, count(*) AS event_count, min(event_time) AS start_time, max(event_time) AS end_time,
       max(odometer) - min(odometer) AS distance_km, avg(vehicle_speed) AS avg_speed, max(vehicle_speed) AS max_speed,
       max(engine_temp) AS max_engine_temp,
       arg_min(fuel_level, (event_time, telemetry_id)) - arg_max(fuel_level, (event_time, telemetry_id)) AS fuel_used
FROM unique_truck_events
WHERE journey_id IS NOT NULL
GROUP BY ALL
