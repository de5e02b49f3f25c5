WITH own AS (
    SELECT meter_id, transformer_id, date_diff('minute', TIMESTAMPTZ '2024-05-31 23:00:00Z', event_time) AS t,
           avg(voltage_volts / voltage) AS own
    FROM meter_readings JOIN meters USING (meter_id)
    WHERE voltage_volts > 0 AND voltage > 0 AND t BETWEEN 0 AND 119
    GROUP BY ALL
), compared AS (
    SELECT a.meter_id, transformer_id, t, a.own, avg(b.own) AS neighbours
    FROM own a JOIN own b USING (transformer_id, t)
    WHERE a.meter_id <> b.meter_id
    GROUP BY ALL
)
SELECT meter_id, transformer_id, count(*) AS shared_bins,
       CASE WHEN max(own) - min(own) > 1e-9 AND max(neighbours) - min(neighbours) > 1e-9
            THEN corr(own, neighbours) END AS correlation_coefficient
FROM compared
GROUP BY ALL
