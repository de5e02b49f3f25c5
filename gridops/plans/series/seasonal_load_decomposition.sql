-- uses: tag_minute_grid
WITH fitted AS (
    SELECT *, trend + avg(series_value - trend) OVER (PARTITION BY tag, t % 15) AS baseline
    FROM tag_minute_grid WHERE metric = 'active_power_kw'
)
SELECT meter_id, bin_start, series_value, trend, baseline,
       CASE WHEN residual > p90 + margin THEN 1 WHEN residual < p10 - margin THEN -1 ELSE 0 END AS anomaly_flag
FROM (
    SELECT *, series_value - baseline AS residual, quantile_cont(residual, 0.1) OVER tags AS p10,
           quantile_cont(residual, 0.9) OVER tags AS p90, 1.5 * (p90 - p10) + 1e-9 AS margin
    FROM fitted WINDOW tags AS (PARTITION BY tag)
)
