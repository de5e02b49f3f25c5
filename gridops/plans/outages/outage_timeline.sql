-- uses: dark_spells, meter_paths
SELECT feeder_id, bin_start, count(DISTINCT meter_id) AS meters_out
FROM dark_spells
JOIN meter_paths USING (meter_id)
JOIN generate_series(TIMESTAMPTZ '2024-05-31 23:00:00Z', TIMESTAMPTZ '2024-06-01 01:00:00Z', INTERVAL 1 MINUTE)
     bins(bin_start)
  ON lost_time < bin_start + INTERVAL 1 MINUTE AND (restored_time IS NULL OR restored_time > bin_start)
GROUP BY ALL
