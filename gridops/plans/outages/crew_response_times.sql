-- uses: outage_gasps, truck_events
WITH losses AS (
    SELECT outage_id, t.transformer_id, t.longitude, t.latitude, count(DISTINCT meter_id) AS meter_count,
           min(event_time) AS lost_time
    FROM outage_gasps JOIN meters m USING (meter_id) JOIN transformers t ON t.transformer_id = m.transformer_id
    WHERE outage_id IS NOT NULL GROUP BY ALL
)
SELECT outage_id, transformer_id, meter_count, lost_time, count(DISTINCT e.vehicle_id) AS truck_count,
       first(e.vehicle_id ORDER BY event_time, e.vehicle_id) AS vehicle_id, min(event_time) AS arrival_time,
       (epoch_us(arrival_time) - epoch_us(lost_time)) / 6e7 AS response_minutes
FROM losses
LEFT JOIN (SELECT * FROM truck_events WHERE has_position) e
  ON event_time BETWEEN lost_time AND lost_time + INTERVAL 2 HOUR
 AND 2 * 6371008.8 * asin(sqrt(
         sin(radians(lat - latitude) / 2) ** 2
         + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2
     )) <= 1000
GROUP BY outage_id, transformer_id, meter_count, lost_time
