-- uses: outage_gasps, gasps_in_zones
SELECT g.*, count(DISTINCT frame_id) OVER (PARTITION BY alert_id) AS frame_count, rain_rate, intensity_level, frame_time
FROM outage_gasps g LEFT JOIN gasps_in_zones USING (alert_id)
QUALIFY row_number() OVER (
    PARTITION BY alert_id ORDER BY rain_rate DESC NULLS LAST, frame_time DESC, frame_id DESC, zone_index DESC
) = 1
