-- uses: metric_values
SELECT tag, event_time, value AS tag_value FROM metric_values WHERE value IS NOT NULL
