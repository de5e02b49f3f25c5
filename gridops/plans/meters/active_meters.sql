SELECT meter_id, meter_type, transformer_id,
       meter_id IN (
           SELECT meter_id FROM meter_alerts WHERE message_type = 'last_gasp' AND failure_type = 'tamper_detection'
       ) AS tampered,
       meter_id IN (SELECT meter_id FROM meter_alerts WHERE message_type = 'battery_warning') AS battery_low
FROM meters
WHERE meter_id NOT IN (
    SELECT meter_id FROM meter_alerts
    WHERE message_type = 'last_gasp' AND failure_type IS DISTINCT FROM 'tamper_detection'
)
