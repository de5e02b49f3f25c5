WITH loads AS (
    SELECT meter_id, transformer_id, date_trunc('minute', event_time) AS minute_start,
           avg(active_power_kw) AS kw, avg(apparent_power_kva) AS kva
    FROM meter_readings JOIN meters USING (meter_id)
    WHERE event_time BETWEEN TIMESTAMPTZ '2024-05-31 23:00:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
    GROUP BY ALL
), minutes AS (
    SELECT 'transformer' AS asset_type, transformer_id AS asset_id, kva_rating::DOUBLE AS rating, minute_start,
           sum(kva) AS total
    FROM loads JOIN transformers USING (transformer_id) GROUP BY ALL
    UNION ALL
    SELECT 'feeder', feeder_id, max_load_kw, minute_start, sum(kw)
    FROM loads JOIN transformers USING (transformer_id) JOIN feeders USING (feeder_id) GROUP BY ALL
    UNION ALL
    SELECT 'substation', substation_id, capacity_mva * 1e3, minute_start, sum(kva)
    FROM loads JOIN transformers USING (transformer_id) JOIN feeders USING (feeder_id)
    JOIN substations USING (substation_id) GROUP BY ALL
)
SELECT asset_type, asset_id, rating, max(total) AS peak_load, avg(total) AS avg_load,
       CASE WHEN rating > 0 THEN peak_load / rating END AS peak_utilisation,
       count(*) FILTER (total > rating + 1e-6) AS overloaded_minutes
FROM minutes
WHERE total IS NOT NULL
GROUP BY asset_type, asset_id, rating
