-- uses: bus_documents
SELECT bus_offset, (place - 1)::INT AS zone_index, event_time AS frame_time,
       document ->> '$.properties.storm_system_id' AS storm_system_id,
       TRY_CAST((document -> '$.properties.frame_number')::VARCHAR AS BIGINT) AS frame_number,
       document ->> '$.properties.storm_phase' AS storm_phase,
       feature ->> '$.properties.intensity_level' AS intensity_level, feature ->> '$.properties.color' AS color,
       TRY_CAST((feature -> '$.properties.rainfall_rate_mm_per_hour')::VARCHAR AS DOUBLE) AS rainfall_rate_mm_per_hour,
       json_transform(feature -> '$.geometry.coordinates[0]', '[["DOUBLE"]]') AS ring
FROM bus_documents, unnest(json_extract(document, '$.features[*]')) WITH ORDINALITY listed(feature, place)
WHERE topic = 'weather' AND event_time IS NOT NULL
