-- uses: outage_signals
SELECT transformer_id, count(*) FILTER (meter_id IN (
           SELECT meter_id FROM outage_signals
           WHERE event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:30:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
       )) AS impacted_meters, count(*) AS served_meters
FROM meters
GROUP BY transformer_id
HAVING impacted_meters > 0
ORDER BY impacted_meters DESC, transformer_id
LIMIT 1
