WITH features AS (
    SELECT file_name, (place - 1)::INT AS feature_index, feature,
           CASE feature ->> '$.geometry.type'
               WHEN 'LineString' THEN [json_transform(feature -> '$.geometry.coordinates', '[["DOUBLE"]]')]
               WHEN 'MultiLineString' THEN json_transform(feature -> '$.geometry.coordinates', '[[["DOUBLE"]]]')
           END AS parts
    FROM line_files,
         unnest(json_extract(TRY_CAST(file_text AS JSON), '$.features[*]')) WITH ORDINALITY listed(feature, place)
)
SELECT file_name, feature_index, (place - 1)::INT AS part_index,
       TRY_CAST(feature ->> '$.properties.OBJECTID' AS BIGINT) AS object_id,
       feature ->> '$.properties.TYPE' AS line_type,
       TRY_CAST(feature ->> '$.properties.VOLTAGE' AS DOUBLE) AS voltage_kv,
       feature ->> '$.properties.VOLT_CLASS' AS volt_class, points,
       list_sum([2 * 6371008.8 * asin(sqrt(
           sin(radians(points[i + 1][2] - points[i][2]) / 2) ** 2
           + cos(radians(points[i][2])) * cos(radians(points[i + 1][2]))
           * sin(radians(points[i + 1][1] - points[i][1]) / 2) ** 2
       )) FOR i IN range(1, len(points))]) AS length_m
FROM features, unnest(parts) WITH ORDINALITY listed(points, place)
WHERE len(points) >= 2
