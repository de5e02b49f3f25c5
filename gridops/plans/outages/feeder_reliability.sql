-- uses: dark_spells, meter_paths
SELECT feeder_id, count(DISTINCT meter_id) AS meter_count, count(minutes) AS interruption_count,
       interruption_count / meter_count AS saifi, coalesce(sum(minutes), 0) / meter_count AS saidi_minutes,
       avg(minutes) AS caidi_minutes
FROM meter_paths
LEFT JOIN (SELECT * FROM dark_spells WHERE minutes > 5) USING (meter_id)
GROUP BY feeder_id
