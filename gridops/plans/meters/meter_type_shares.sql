SELECT meter_type, count(DISTINCT meter_id) AS meter_count,
       100 * meter_count / sum(meter_count) OVER () AS meter_percent,
       coalesce(sum(r.energy_delivered_kwh), 0) AS energy_delivered_kwh,
       100 * coalesce(sum(r.energy_delivered_kwh), 0) / nullif(sum(sum(r.energy_delivered_kwh)) OVER (), 0)
           AS energy_percent
FROM meters LEFT JOIN meter_readings r USING (meter_id)
GROUP BY meter_type
