-- uses: explored_readings
SELECT (4 - bit_count(grouping(substation_id, feeder_id, transformer_id, meter_id)))::INT AS depth,
       substation_id, feeder_id, transformer_id, meter_id, count(DISTINCT meter_id) AS meter_count,
       count(DISTINCT meter_id) FILTER (reading_id IS NOT NULL) AS reporting_meters,
       sum(energy_net_kwh) AS energy_net_kwh
FROM explored_readings
GROUP BY ROLLUP (substation_id, feeder_id, transformer_id, meter_id)
HAVING count(*) > 0
