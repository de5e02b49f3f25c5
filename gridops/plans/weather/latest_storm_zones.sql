-- uses: rain_zones, frame_times
SELECT frame_id, zone_index, frame_time, intensity_level, rain_rate AS rainfall_rate,
       coalesce(color, CASE intensity_level
           WHEN 'light' THEN '#32CD32' WHEN 'moderate' THEN '#FFD700' WHEN 'heavy' THEN '#FF8C00'
           WHEN 'extra_heavy' THEN '#FF0000' ELSE '#808080'
       END) AS polygon_color, ring
FROM rain_zones
WHERE frame_time = (SELECT max(frame_time) FROM frame_times)
