-- uses: tag_minute_grid
SELECT tag, count(*)::INT AS bin_count,
       low AS min_value, (min(t) FILTER (value <= low + 1e-9) - min(t))::INT AS min_idx,
       high AS max_value, (min(t) FILTER (value >= high - 1e-9) - min(t))::INT AS max_idx,
       avg(value) AS avg_value, stddev_samp(value) AS stdev_value, var_samp(value) AS variance_value
FROM (
    SELECT tag, t, coalesce(known, 0) AS value, min(value) OVER tags AS low, max(value) OVER tags AS high
    FROM tag_minute_grid WINDOW tags AS (PARTITION BY tag)
)
GROUP BY tag, low, high
