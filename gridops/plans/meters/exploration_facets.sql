-- uses: explored_readings
WITH marked AS (
    SELECT *, service_class IN ('Residential', 'Commercial') AS by_class,
           feeder_name IS DISTINCT FROM 'Circuit A' AS by_feeder
    FROM explored_readings WHERE reading_id IS NOT NULL
)
SELECT facet, facet_value, count(DISTINCT meter_id) AS meter_count, sum(energy_net_kwh) AS energy_net_kwh,
       min(frequency_hz) AS min_frequency_hz, max(frequency_hz) AS max_frequency_hz
FROM (
    SELECT 'city' AS facet, city AS facet_value, * FROM marked WHERE by_class AND by_feeder
    UNION ALL SELECT 'service_class', service_class, * FROM marked WHERE by_feeder
    UNION ALL SELECT 'feeder_name', feeder_name, * FROM marked WHERE by_class
    UNION ALL SELECT 'all', NULL, marked.* FROM (SELECT 1) LEFT JOIN marked ON by_class AND by_feeder
)
GROUP BY facet, facet_value
