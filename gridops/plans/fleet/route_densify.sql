-- uses: route_segments
SELECT route_id, (row_number() OVER (PARTITION BY route_id ORDER BY point_index, piece) - 1)::INT AS point_index,
       lat + dlat * piece / pieces AS lat, lon + dlon * piece / pieces AS lon,
       (count(*) OVER (PARTITION BY route_id))::INT AS total_points
FROM (
    SELECT *, greatest(1, ceil(sqrt(dlat ** 2 + dlon ** 2) / 0.0002 - 1e-9))::INT AS pieces,
           unnest(range(pieces)) AS piece
    FROM route_segments
)
