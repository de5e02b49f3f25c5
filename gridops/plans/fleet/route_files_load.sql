WITH decoded AS (
    SELECT file_name, TRY_CAST(file_text AS JSON) AS document,
           TRY_CAST(if(json_type(document) = 'VARCHAR', document ->> '$', file_text) AS JSON) AS content
    FROM route_files
), routes AS (
    SELECT file_name, route ->> 'route_id' AS route_id,
           [p FOR p IN json_transform(route -> 'points', '[["DOUBLE"]]') IF p[1] + p[2] IS NOT NULL] AS points
    FROM decoded, unnest(json_extract(content, '$[*]')) WITH ORDINALITY listed(route, place)
    WHERE route_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY file_name DESC, place DESC) = 1
)
SELECT route_id, (place - 1)::INT AS point_index, point[1] AS lat, point[2] AS lon, file_name,
       len(points)::INT AS point_count
FROM routes, unnest(points) WITH ORDINALITY listed(point, place)
