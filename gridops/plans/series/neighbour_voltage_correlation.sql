-- uses: tag_minutes
WITH series AS (SELECT * FROM tag_minutes JOIN meters USING (meter_id) WHERE metric = 'voltage_volts' AND t < 120)
SELECT a.transformer_id, a.meter_id AS meter_a, b.meter_id AS meter_b, count(*)::INT AS shared_minutes,
       CASE WHEN max(a.known) - min(a.known) > 1e-9 AND max(b.known) - min(b.known) > 1e-9
            THEN corr(a.known, b.known) END AS correlation_coefficient
FROM series a JOIN series b ON a.transformer_id = b.transformer_id AND a.t = b.t AND a.meter_id < b.meter_id
GROUP BY a.transformer_id, a.meter_id, b.meter_id
