SELECT meter_id, count(*) AS sample_count, regr_slope(battery_voltage, micros) * 3.6e9 AS volts_per_hour,
       regr_intercept(battery_voltage, micros) AS volts_now,
       CASE WHEN volts_now <= 3.1 THEN 0 WHEN volts_per_hour < -0.001 THEN (3.1 - volts_now) / volts_per_hour END
           AS hours_left
FROM (
    SELECT DISTINCT *, epoch_us(event_time) - epoch_us(TIMESTAMPTZ '2024-06-01 01:00:00Z') AS micros
    FROM meter_readings
)
WHERE battery_voltage IS NOT NULL AND micros / 3.6e9 BETWEEN -48 AND 0
GROUP BY meter_id
HAVING count(DISTINCT event_time) >= 2
