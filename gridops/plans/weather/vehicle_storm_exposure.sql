-- uses: unique_truck_events, frame_times, zone_edges
WITH in_rain AS (
    SELECT telemetry_id, vehicle_id, event_time, frame_id, zone_index, intensity_level, rain_rate
    FROM (SELECT * FROM unique_truck_events ASOF JOIN frame_times ON event_time >= frame_time)
    JOIN zone_edges USING (frame_time)
    WHERE has_position AND event_time <= frame_time + INTERVAL 5 MINUTE
      AND (y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT vehicle_id, intensity_level, count(DISTINCT telemetry_id) AS event_count, min(event_time) AS first_time,
       max(event_time) AS last_time, max(rain_rate) AS max_rain_rate
FROM in_rain
GROUP BY ALL
