-- uses: truck_events
SELECT telemetry_id, vehicle_id, event_time, enqueued_time, lat, lon, engine_rpm, vehicle_speed, engine_temp,
       accelerator_pedal_position, brake_pedal_position, fuel_level, transmission_gear_position
FROM truck_events
WHERE event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:55:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
ORDER BY enqueued_time DESC, vehicle_id DESC
