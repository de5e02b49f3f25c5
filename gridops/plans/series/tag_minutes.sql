-- uses: metric_values
-- Each tag's average per occupied minute of the last two hours; minutes count from 0 to 120.
SELECT tag, meter_id, metric, date_diff('minute', TIMESTAMPTZ '2024-05-31 23:00:00Z', event_time) AS t,
       avg(value) AS known
FROM metric_values
WHERE value IS NOT NULL AND event_time BETWEEN TIMESTAMPTZ '2024-05-31 23:00:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
GROUP BY ALL
