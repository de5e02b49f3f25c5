SELECT meter_id, count(DISTINCT alert_id) OVER (PARTITION BY meter_id) AS warning_count, event_time AS warning_time,
       battery_voltage, estimated_remaining_hours, street_address, city, communication_type
FROM meter_alerts LEFT JOIN meters USING (meter_id)
WHERE message_type = 'battery_warning'
  AND event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:30:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY event_time DESC, alert_id DESC) = 1
