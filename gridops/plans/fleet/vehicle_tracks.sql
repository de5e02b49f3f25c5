-- uses: unique_truck_events
SELECT vehicle_id, journey_id, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*)::INT AS point_count, list([lon, lat] ORDER BY event_time, telemetry_id) AS points,
       coalesce(sum(2 * 6371008.8 * asin(sqrt(
           sin(radians(lat - lat0) / 2) ** 2
           + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2
       ))), 0) AS length_m
FROM (
    SELECT *, lag(lon) OVER track AS lon0, lag(lat) OVER track AS lat0
    FROM unique_truck_events
    WHERE has_position AND event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
    WINDOW track AS (PARTITION BY vehicle_id, journey_id ORDER BY event_time, telemetry_id)
)
GROUP BY vehicle_id, journey_id
