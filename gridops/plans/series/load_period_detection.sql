-- uses: tag_minute_grid
WITH residuals AS (
    SELECT meter_id, t, series_value - trend AS x FROM tag_minute_grid WHERE metric = 'active_power_kw'
), totals AS (
    SELECT meter_id, count(*)::INT AS bin_count, sum(x * x) AS energy FROM residuals GROUP BY ALL
), scores AS (
    SELECT meter_id, bin_count, b.t - a.t AS k, sum(a.x * b.x / energy) AS score
    FROM totals JOIN residuals a USING (meter_id) JOIN residuals b USING (meter_id)
    WHERE b.t > a.t AND energy >= 1e-12
    GROUP BY ALL
), peaks AS (
    SELECT * FROM scores
    WINDOW lags AS (PARTITION BY meter_id ORDER BY k)
    QUALIFY score > lag(score) OVER lags AND score > lead(score) OVER lags AND score >= 0.4 AND 2 * k <= bin_count
)
SELECT meter_id, totals.bin_count, coalesce(k, 0)::INT AS period_minutes, score
FROM totals LEFT JOIN peaks USING (meter_id)
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY score DESC, k) = 1
