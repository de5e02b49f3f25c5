-- uses: truck_events
WITH trucks AS (
    SELECT * FROM truck_events
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, telemetry_id DESC) = 1
)
SELECT transformer_id, vehicle_id,
       2 * 6371008.8 * asin(sqrt(
           sin(radians(lat - latitude) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2
       )) AS distance_m,
       distance_m / 1609.344 AS distance_miles
FROM transformers LEFT JOIN trucks ON has_position
WHERE transformer_id IN (SELECT transformer_id FROM meters)
QUALIFY row_number() OVER (PARTITION BY transformer_id ORDER BY distance_m, vehicle_id) = 1
