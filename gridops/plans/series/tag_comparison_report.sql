WITH samples AS (
    SELECT customer_id, meter_id || '-' || metric AS tag, epoch_us(event_time) AS moment, tag_value
    FROM (UNPIVOT (SELECT meter_id, event_time, active_power_kw, voltage_volts FROM meter_readings)
          ON active_power_kw, voltage_volts INTO NAME metric VALUE tag_value)
    JOIN meters USING (meter_id)
    WHERE event_time BETWEEN TIMESTAMPTZ '2024-05-29 22:30:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
), by_clock AS (
    SELECT tag, moment // 3600000000 AS bin, avg(tag_value) AS average FROM samples GROUP BY ALL
), described AS (
    SELECT tag, tag AS tag1, min(x) AS min_value, max(x) AS max_value, avg(x) AS avg_value,
           stddev_samp(x) AS stdev_value, var_samp(x) AS variance_value
    FROM (SELECT tag, coalesce(average, 0) AS x
          FROM (SELECT tag, unnest(generate_series(min(bin), max(bin))) AS bin FROM by_clock GROUP BY tag)
          LEFT JOIN by_clock USING (tag, bin))
    GROUP BY tag
), from_start AS (
    SELECT tag, (moment - epoch_us(TIMESTAMPTZ '2024-05-29 22:30:00Z')) // 3600000000 AS bin, avg(tag_value) AS average
    FROM samples WHERE moment < epoch_us(TIMESTAMPTZ '2024-06-01 01:00:00Z') GROUP BY ALL
), series AS (
    SELECT customer_id, tag, bin, coalesce(average, 0) AS x
    FROM (SELECT *, unnest(range(51)) AS bin FROM (SELECT DISTINCT customer_id, tag FROM samples))
    LEFT JOIN from_start USING (tag, bin)
), pairs AS (
    SELECT customer_id, a.tag, b.tag AS tag1, 3600::BIGINT AS step_seconds,
           if(least(max(a.x) - min(a.x), max(b.x) - min(b.x)) > 1e-9, corr(a.x, b.x), NULL) AS correlation_coefficient
    FROM series a JOIN series b USING (customer_id, bin) WHERE a.tag <= b.tag GROUP BY customer_id, a.tag, b.tag
)
SELECT * FROM pairs LEFT JOIN described USING (tag, tag1)
