-- uses: zone_edges
SELECT transformer_id, feeder_id, frame_id, zone_index, frame_time, intensity_level, rain_rate
FROM transformers JOIN zone_edges
  ON (y1 > latitude) <> (y2 > latitude) AND longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)
GROUP BY ALL
HAVING count(*) % 2 = 1
