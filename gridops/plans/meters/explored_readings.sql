-- uses: meter_paths
-- Every registered meter with its readings of the twelve-hour look-back, if any.
SELECT m.*, r.reading_id, r.energy_net_kwh, r.frequency_hz
FROM meter_paths m
LEFT JOIN meter_readings r ON r.meter_id = m.meter_id AND r.event_time >= TIMESTAMPTZ '2024-05-31 13:00:00Z'
