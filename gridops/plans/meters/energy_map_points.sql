-- uses: explored_readings
SELECT longitude, latitude, count(DISTINCT meter_id) AS meter_count, sum(energy_net_kwh) AS energy_net_kwh
FROM explored_readings
GROUP BY ALL
