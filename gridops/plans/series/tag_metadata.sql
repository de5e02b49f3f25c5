-- uses: metric_values
SELECT DISTINCT tag, meter_id AS meter, metric FROM metric_values WHERE value IS NOT NULL
