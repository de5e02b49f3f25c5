-- uses: route_files_load
-- Each route point with the step to the next one; the last point has a step of no length.
SELECT *, coalesce(lead(lat) OVER along - lat, 0) AS dlat, coalesce(lead(lon) OVER along - lon, 0) AS dlon
FROM route_files_load
WINDOW along AS (PARTITION BY route_id ORDER BY point_index)
