-- uses: transmission_lines_load, zone_edges, frame_times
WITH segments AS (
    SELECT file_name, feature_index, object_id, part_index, i, points[i][1] AS x, points[i][2] AS y,
           points[i + 1][1] - x AS dx, points[i + 1][2] - y AS dy
    FROM transmission_lines_load, range(1, len(points)) starts(i)
), against_edges AS (
    SELECT *, nullif(dx * (y2 - y1) - dy * (x2 - x1), 0) AS determinant,
           ((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1)) / determinant AS along_segment,
           ((x1 - x) * dy - (y1 - y) * dx) / determinant AS along_edge
    FROM segments, zone_edges
    WHERE frame_time = (SELECT max(frame_time) FROM frame_times)
), met AS (
    SELECT DISTINCT file_name, feature_index, object_id, frame_id, zone_index, rain_rate
    FROM against_edges
    GROUP BY file_name, feature_index, object_id, part_index, i, frame_id, zone_index, rain_rate
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
        OR bool_or(along_segment BETWEEN 0 AND 1 AND along_edge BETWEEN 0 AND 1)
)
SELECT file_name, feature_index, object_id, count(*) AS zone_count, max(rain_rate) AS max_rain_rate
FROM met
GROUP BY ALL
