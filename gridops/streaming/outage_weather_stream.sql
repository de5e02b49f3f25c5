-- uses: gasps_in_zones
SELECT alert_id, frame_id, zone_index, meter_id, intensity_level,
       (epoch_us(event_time) - epoch_us(frame_time)) / 1e6 AS lag_seconds
FROM gasps_in_zones
WHERE intensity_level IN ('heavy', 'extra_heavy')
