-- uses: truck_events
SELECT vehicle_id, event_time, lat, lon, driver_id[1] AS driver_id, vehicle_speed, fuel_level
FROM truck_events
WHERE has_position
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, telemetry_id DESC) = 1
