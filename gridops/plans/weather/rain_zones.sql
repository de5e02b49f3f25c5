-- Every zone of every distinct frame, with its closed ring. The frame time is null where unreadable.
SELECT frame_id, (place - 1)::INT AS zone_index,
       TRY_CAST(props.frame_time || if(regexp_matches(props.frame_time, ':.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
           AS frame_time,
       feature.props.intensity_level, feature.props.rainfall_rate_mm_per_hour AS rain_rate, feature.props.color,
       feature.geom.coordinates[1] AS given, if(given[1] = given[-1], given, given || [given[1]]) AS ring
FROM (SELECT DISTINCT ON (frame_id) * FROM weather_frames), unnest(features) WITH ORDINALITY listed(feature, place)
WHERE len(given) >= 3
