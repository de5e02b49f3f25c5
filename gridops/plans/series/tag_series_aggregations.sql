-- uses: metric_values
WITH bins AS (
    SELECT tag, time_bucket(INTERVAL 30 MINUTE, event_time) AS bin_start, avg(value) AS avg_value,
           count(*) AS count_value, count(DISTINCT value) AS distinct_value, min(value) AS min_value,
           max(value) AS max_value, sum(value) AS sum_value
    FROM metric_values
    WHERE metric IN ('energy_delivered_kwh', 'power_factor') AND value IS NOT NULL
      AND event_time BETWEEN TIMESTAMPTZ '2024-05-30 01:00:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
    GROUP BY ALL
), grid AS (
    SELECT tag, unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 30 MINUTE)) AS bin_start
    FROM bins GROUP BY tag
)
SELECT *, coalesce(count_value, 0) AS record_count FROM grid LEFT JOIN bins USING (tag, bin_start)
