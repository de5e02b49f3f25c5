-- uses: outage_signals
SELECT meter_id, transformer_id, count(*) FILTER (NOT is_gasp) AS outage_readings,
       count(*) FILTER (is_gasp) AS gasp_count, min(event_time) AS first_signal, max(event_time) AS last_signal
FROM outage_signals LEFT JOIN meters USING (meter_id)
WHERE event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
GROUP BY ALL
