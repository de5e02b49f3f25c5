SELECT failure_type, firmware_version, error_code, count(*) AS occurrences, count(DISTINCT alert_id) AS alert_count,
       count(DISTINCT meter_id) AS meter_count, max(event_time) AS last_seen
FROM (SELECT *, unnest(error_codes) AS error_code FROM (SELECT DISTINCT * FROM meter_alerts))
WHERE message_type = 'last_gasp' AND error_code IS NOT NULL
GROUP BY ALL
