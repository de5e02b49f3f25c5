SELECT 'reading' AS origin, reading_id AS origin_id, condition_name, meter_id, event_time, 'normal' AS priority,
       battery_voltage, NULL AS alert_code, NULL AS outage_id, voltage_volts
FROM meter_readings
UNPIVOT (raised FOR condition_name IN (tamper_detected, power_outage, communication_error, meter_error))
WHERE raised
UNION
SELECT 'alert', alert_id, coalesce(message_type, 'unknown'), meter_id, event_time, priority,
       battery_voltage, alert_code, outage_id, NULL
FROM meter_alerts
