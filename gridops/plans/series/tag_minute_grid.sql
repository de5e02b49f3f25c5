-- uses: tag_minutes
-- Each tag's minutes from its first to its last occupied one, interpolated, with its trend line.
WITH grid AS (
    SELECT tag, meter_id, metric, unnest(generate_series(min(t), max(t))) AS t
    FROM tag_minutes GROUP BY tag, meter_id, metric
), filled AS (
    SELECT g.*, CASE WHEN a.t = g.t THEN a.known END AS known,
           if(a.t = b.t, a.known, a.known + (b.known - a.known) * (g.t - a.t) / (b.t - a.t)) AS series_value
    FROM grid g
    ASOF JOIN tag_minutes a ON a.tag = g.tag AND a.t <= g.t
    ASOF JOIN tag_minutes b ON b.tag = g.tag AND b.t >= g.t
)
SELECT *, TIMESTAMPTZ '2024-05-31 23:00:00Z' + to_minutes(t) AS bin_start,
       if(count(*) OVER tags = 1, series_value,
          regr_intercept(series_value, t) OVER tags + t * regr_slope(series_value, t) OVER tags) AS trend
FROM filled
WINDOW tags AS (PARTITION BY tag)
