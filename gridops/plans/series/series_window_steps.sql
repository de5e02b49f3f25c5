WITH requests AS (
    SELECT look_back, preferred, max_bins, TIMESTAMP '2024-06-01 01:00:00' - to_seconds(span) AS range_start,
           min(step)::BIGINT AS step_seconds
    FROM (VALUES ('1hour', 3600), ('1day', 86400), ('365days', 31536000)) periods(look_back, span),
         (VALUES ('Auto', 0), ('1min', 60)) preferences(preferred, least_step),
         (VALUES (100), (1000)) limits(max_bins),
         unnest([1, 2, 5, 10, 15, 30, 60, 120, 300, 600, 900, 1800, 3600, 7200, 10800, 21600, 43200, 86400, 604800])
             steps(step)
    WHERE span / step <= max_bins AND step >= least_step
    GROUP BY ALL
)
SELECT look_back, preferred, max_bins,
       time_bucket(to_seconds(step_seconds), event_time, TIMESTAMPTZ '2024-01-01 00:00:00Z') AS bin_start,
       step_seconds, preferred <> 'Auto' AND step_seconds <> 60 AS widened,
       strftime(range_start, '%Y-%m-%dT%H:%M:%S') || ' - 2024-06-01T01:00:00' AS period_label,
       count(*) AS reading_count, avg(active_power_kw) AS avg_power_kw
FROM requests
JOIN meter_readings ON event_time BETWEEN timezone('UTC', range_start) AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
GROUP BY ALL
