-- uses: rain_zones
-- One row per edge of each timed zone. A point is inside if a ray to the east meets an odd number of edges.
SELECT frame_id, zone_index, frame_time, intensity_level, rain_rate,
       ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
FROM rain_zones, range(1, len(ring)) corners(i)
WHERE frame_time IS NOT NULL
