-- uses: tag_common_axis
WITH series AS (SELECT *, coalesce(known, 0) AS value FROM tag_common_axis)
SELECT a.tag, b.tag AS tag1,
       CASE WHEN max(a.value) - min(a.value) > 1e-9 AND max(b.value) - min(b.value) > 1e-9
            THEN corr(a.value, b.value) END AS correlation_coefficient
FROM series a JOIN series b ON a.meter_id = b.meter_id AND a.t = b.t AND a.tag <= b.tag
GROUP BY a.tag, b.tag
