-- uses: outage_gasps, zone_edges
SELECT alert_id, meter_id, event_time, frame_id, zone_index, frame_time, intensity_level, rain_rate
FROM outage_gasps JOIN meters USING (meter_id)
JOIN zone_edges ON frame_time BETWEEN event_time - INTERVAL 5 MINUTE AND event_time
WHERE (y1 > latitude) <> (y2 > latitude) AND longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)
GROUP BY ALL
HAVING count(*) % 2 = 1
