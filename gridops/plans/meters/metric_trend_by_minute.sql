-- uses: metric_values
SELECT service_class, date_trunc('minute', event_time) AS minute_start, metric,
       avg(value) AS avg_value, count(value) AS value_count
FROM metric_values LEFT JOIN meters USING (meter_id)
WHERE event_time >= TIMESTAMPTZ '2024-05-31 13:00:00Z'
GROUP BY ALL
