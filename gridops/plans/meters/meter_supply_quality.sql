-- uses: meter_paths
SELECT meter_id, transformer_id, feeder_id, count(*) AS reading_count,
       count(*) FILTER (per_unit < 0.95) AS low_voltage_count, count(*) FILTER (per_unit > 1.05) AS high_voltage_count,
       count(*) FILTER (abs(current_amps) > max_amps) AS overcurrent_count,
       min(per_unit) AS min_per_unit, max(per_unit) AS max_per_unit
FROM (SELECT *, CASE WHEN voltage_volts > 0 AND voltage > 0 THEN voltage_volts / voltage END AS per_unit
      FROM meter_readings JOIN meter_paths USING (meter_id))
GROUP BY ALL
