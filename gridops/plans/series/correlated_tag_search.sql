-- uses: tag_common_axis
WITH series AS (
    SELECT tag, meter_id, t, coalesce(known, 0) AS value FROM tag_common_axis
    WHERE metric IN ('active_power_kw', 'voltage_volts')
    QUALIFY max(value) OVER (PARTITION BY tag) - min(value) OVER (PARTITION BY tag) > 1e-9
)
SELECT a.tag, b.tag AS tag1, a.meter_id, b.meter_id AS meter_id1, corr(a.value, b.value) AS correlation_coefficient
FROM series a JOIN series b ON a.t = b.t AND a.tag < b.tag
GROUP BY ALL HAVING abs(correlation_coefficient) >= 0.95
