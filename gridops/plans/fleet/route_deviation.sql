-- uses: route_segments, unique_truck_events
WITH to_segments AS (
    SELECT vehicle_id, route_id, telemetry_id, e.lat - s.lat AS x, e.lon - s.lon AS y,
           least(1, greatest(0, (x * dlat + y * dlon) / nullif(dlat ** 2 + dlon ** 2, 0))) AS along,
           sqrt((x - along * dlat) ** 2 + (y - along * dlon) ** 2) AS distance
    FROM unique_truck_events e JOIN route_segments s ON vehicle_id = 'Truck' || route_id
    WHERE has_position
)
SELECT vehicle_id, route_id, count(*) AS event_count, avg(deviation) AS avg_deviation,
       max(deviation) AS max_deviation, count(*) FILTER (deviation > 0.001) AS off_route_events
FROM (SELECT vehicle_id, route_id, telemetry_id, min(distance) AS deviation FROM to_segments GROUP BY ALL)
GROUP BY ALL
