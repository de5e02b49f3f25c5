-- uses: tag_minute_grid
SELECT tag, bin_start, series_value, if(residual > p90, 1, -1) AS direction
FROM (
    SELECT *, series_value - trend AS residual, quantile_cont(residual, 0.1) OVER tags AS p10,
           quantile_cont(residual, 0.9) OVER tags AS p90, 1.5 * (p90 - p10) + 1e-9 AS margin
    FROM tag_minute_grid WINDOW tags AS (PARTITION BY tag)
)
WHERE residual NOT BETWEEN p10 - margin AND p90 + margin
