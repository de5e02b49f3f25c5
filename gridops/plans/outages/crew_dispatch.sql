-- uses: outage_gasps, vehicle_positions
WITH RECURSIVE waiting AS (
    SELECT transformer_id, t.longitude, t.latitude, count(DISTINCT meter_id) AS meters_out
    FROM outage_gasps JOIN meters USING (meter_id) JOIN transformers t USING (transformer_id)
    WHERE event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:30:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
    GROUP BY ALL
), pairs AS (
    SELECT 2 * 6371008.8 * asin(sqrt(
           sin(radians(lat - latitude) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2
       )) AS distance_m, transformer_id, vehicle_id
    FROM waiting, vehicle_positions
    WHERE distance_m <= 16093.44
), picks(free) AS (
    SELECT list(pairs ORDER BY distance_m, transformer_id, vehicle_id) FROM pairs
    UNION ALL
    SELECT [p FOR p IN free IF p.transformer_id <> free[1].transformer_id AND p.vehicle_id <> free[1].vehicle_id]
    FROM picks WHERE len(free) > 0
)
SELECT transformer_id, meters_out, free[1].vehicle_id AS vehicle_id, free[1].distance_m AS distance_m
FROM waiting LEFT JOIN picks ON transformer_id = free[1].transformer_id
