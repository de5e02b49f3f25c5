SELECT false AS is_gasp, reading_id AS signal_id, meter_id, event_time, enqueued_time
FROM meter_readings WHERE power_outage
UNION
SELECT true, alert_id, meter_id, event_time, enqueued_time FROM meter_alerts WHERE message_type = 'outage_last_gasp'
