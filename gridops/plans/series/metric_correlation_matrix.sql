-- uses: metric_values
WITH averages AS (
    SELECT feeder_id, metric, date_diff('minute', TIMESTAMPTZ '2024-05-31 23:00:00Z', event_time) AS t,
           avg(value) AS known
    FROM metric_values JOIN meters USING (meter_id) JOIN transformers USING (transformer_id)
    WHERE metric IN ('active_power_kw', 'current_amps', 'thd_current_percent', 'voltage_volts') AND t BETWEEN 0 AND 119
    GROUP BY ALL
), series AS (
    SELECT *, coalesce(known, 0) AS value
    FROM (SELECT * FROM (SELECT DISTINCT feeder_id, metric FROM averages), range(120) axis(t))
    LEFT JOIN averages USING (feeder_id, metric, t)
), pairs AS (
    SELECT a.feeder_id, a.metric, b.metric AS other,
           CASE WHEN max(a.value) - min(a.value) > 1e-9 AND max(b.value) - min(b.value) > 1e-9
                THEN corr(a.value, b.value) END AS r
    FROM series a JOIN series b ON a.feeder_id = b.feeder_id AND a.t = b.t AND a.metric <= b.metric
    GROUP BY a.feeder_id, a.metric, b.metric
)
SELECT feeder_id, metric, max(r) FILTER (other = 'active_power_kw') AS active_power_kw,
       max(r) FILTER (other = 'current_amps') AS current_amps,
       max(r) FILTER (other = 'thd_current_percent') AS thd_current_percent,
       max(r) FILTER (other = 'voltage_volts') AS voltage_volts
FROM pairs
GROUP BY ALL
