-- uses: transformers_in_zones, frame_times
SELECT transformer_id, feeder_id, max(rain_rate) AS rain_rate
FROM transformers_in_zones
WHERE frame_time = (SELECT max(frame_time) FROM frame_times)
GROUP BY ALL
