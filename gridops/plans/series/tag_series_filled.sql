-- uses: tag_common_axis
WITH grid AS (SELECT * FROM tag_common_axis WHERE metric = 'voltage_volts'),
     points AS (SELECT * FROM grid WHERE known IS NOT NULL)
SELECT g.tag, TIMESTAMPTZ '2024-05-31 23:00:00Z' + to_minutes(g.t) AS bin_start,
       coalesce(g.known, a.known + (b.known - a.known) * (g.t - a.t) / (b.t - a.t), a.known, b.known) AS series_value,
       g.known IS NULL AS is_filled
FROM grid g
ASOF LEFT JOIN points a ON a.tag = g.tag AND a.t <= g.t
ASOF LEFT JOIN points b ON b.tag = g.tag AND b.t >= g.t
