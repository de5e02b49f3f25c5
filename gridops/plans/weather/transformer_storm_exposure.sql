-- uses: transformers_in_zones
SELECT transformer_id, intensity_level, count(DISTINCT frame_id) AS frame_count, min(frame_time) AS first_time,
       max(frame_time) AS last_time, max(rain_rate) AS max_rain_rate
FROM transformers_in_zones
GROUP BY ALL
