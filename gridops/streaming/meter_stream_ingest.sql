-- uses: meter_messages
SELECT bus_offset, message_type AS destination, reject_reason, document ->> 'messageId' AS message_id, meter_id,
       event_time, active_power_kw, energy_net_kwh, thd_current_percent, battery_voltage, power_outage,
       telemetry ->> 'alert_code' AS alert_code, json_transform(telemetry -> 'error_codes', '["INT"]') AS error_codes,
       telemetry ->> 'outage_id' AS outage_id
FROM meter_messages WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT bus_offset, 'quarantine' AS destination, reject_reason FROM meter_messages WHERE reject_reason IS NOT NULL
