WITH kinds (message_type) AS (
    VALUES ('interval_reading'), ('last_gasp'), ('battery_warning'), ('outage_last_gasp')
), sent AS (
    SELECT 'interval_reading' AS sent_as FROM meter_readings
    UNION ALL
    SELECT coalesce(kinds.message_type, 'other') FROM meter_alerts LEFT JOIN kinds USING (message_type)
)
SELECT message_type, count(sent_as) AS total, count(sent_as) AS successful, 0 AS failed, 1.0::DOUBLE AS success_rate
FROM (FROM kinds UNION ALL VALUES ('other'), ('all')) LEFT JOIN sent ON message_type IN (sent_as, 'all')
GROUP BY ALL
