SELECT DISTINCT alert_id, meter_id, outage_id, event_time FROM meter_alerts WHERE message_type = 'outage_last_gasp'
