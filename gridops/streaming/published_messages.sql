-- What the receipts of a publishing run say, apart from the message and batch ids.
SELECT 'reading' AS origin, reading_id AS origin_id, 'interval_reading' AS message_type, meter_id AS partition_key,
       event_time, 'normal' AS priority, NULL AS correlation_id, battery_voltage
FROM meter_readings
UNION
SELECT 'alert', alert_id, coalesce(message_type, 'unknown'), meter_id,
       event_time, coalesce(priority, 'normal'), outage_id, battery_voltage
FROM meter_alerts
