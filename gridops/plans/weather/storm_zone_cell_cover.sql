-- uses: rain_zones
WITH boxes AS (
    SELECT frame_id, zone_index, ring, min(p[1]) AS min_lon, max(p[1]) AS max_lon,
           min(p[2]) AS min_lat, max(p[2]) AS max_lat
    FROM rain_zones, unnest(ring) corners(p) GROUP BY ALL
), centres AS (
    SELECT frame_id, zone_index, q, r, 0.02 * (q + r / 2) AS x, 0.02 * r * sqrt(3) / 2 AS y
    FROM boxes,
         generate_series(floor(min_lat / 0.01 / sqrt(3))::INT, ceil(max_lat / 0.01 / sqrt(3))::INT) cell_rows(r),
         generate_series(floor(min_lon / 0.02 - r / 2)::INT, ceil(max_lon / 0.02 - r / 2)::INT) cell_columns(q)
), edges AS (
    SELECT frame_id, zone_index, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM rain_zones, range(1, len(ring)) corners(i)
), covered AS (
    SELECT frame_id, zone_index, q, r
    FROM centres JOIN edges USING (frame_id, zone_index)
    WHERE (y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT frame_id, zone_index, min_lon, max_lon, min_lat, max_lat, count(q)::INT AS cell_count,
       coalesce(list('7:' || q || ':' || r ORDER BY q, r) FILTER (q IS NOT NULL), []) AS cell_ids
FROM boxes LEFT JOIN covered USING (frame_id, zone_index)
GROUP BY ALL
