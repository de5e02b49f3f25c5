-- Each feeder's distortion counts, and all its per-unit voltages in order.
SELECT feeder_id, count(*) AS reading_count, count(*) FILTER (thd_voltage_percent > 2.5) AS high_voltage_thd,
       count(*) FILTER (thd_current_percent > 5) AS high_current_thd,
       list_sort(list(voltage_volts / voltage) FILTER (voltage_volts > 0 AND voltage > 0)) AS ordered
FROM meter_readings JOIN meters USING (meter_id) LEFT JOIN transformers USING (transformer_id)
GROUP BY ALL
