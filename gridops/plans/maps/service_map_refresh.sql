-- uses: service_area_cells, vehicle_positions, vehicle_tracks, latest_storm_zones, transmission_lines_load
WITH features AS (
    SELECT cell_status AS layer, polygon AS points FROM service_area_cells
    UNION ALL SELECT 'vehicles', [[lon, lat]] FROM vehicle_positions
    UNION ALL SELECT 'tracks', points FROM vehicle_tracks WHERE point_count >= 2
    UNION ALL SELECT 'weather', ring FROM latest_storm_zones
    UNION ALL SELECT 'lines', points FROM transmission_lines_load
), corners AS (
    SELECT layer, point, place FROM features, unnest(points) WITH ORDINALITY listed(point, place)
)
SELECT layer, count(*) FILTER (place = 1) AS feature_count, count(point) AS point_count,
       min(point[1]) AS min_lon, max(point[1]) AS max_lon, min(point[2]) AS min_lat, max(point[2]) AS max_lat
FROM unnest(['healthy', 'outage', 'vehicles', 'tracks', 'weather', 'lines']) layers(layer)
LEFT JOIN corners USING (layer)
GROUP BY layer
