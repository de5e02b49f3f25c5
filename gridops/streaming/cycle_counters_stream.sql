SELECT date_trunc('minute', enqueued_time) AS minute_start, count(reading_id) AS reading_count,
       count(DISTINCT meter_id) FILTER (reading_id IS NOT NULL) AS active_meters,
       count(*) FILTER (message_type = 'last_gasp') AS failure_count,
       count(*) FILTER (message_type = 'battery_warning') AS warning_count,
       count(*) FILTER (message_type = 'outage_last_gasp') AS gasp_count,
       count(DISTINCT outage_id) FILTER (message_type = 'outage_last_gasp') AS outage_count, count(*) AS message_count
FROM (SELECT * FROM meter_readings UNION ALL BY NAME SELECT * FROM meter_alerts)
GROUP BY ALL
