-- uses: meter_messages, vehicle_stream_ingest, bus_documents
WITH events (table_name, entity_id, delivery, event_time, measure) AS (
    SELECT 'meter_readings', meter_id, reading_id::VARCHAR, event_time, energy_net_kwh FROM meter_readings
    UNION ALL
    SELECT 'meter_alerts', meter_id, alert_id::VARCHAR, event_time, battery_voltage FROM meter_alerts
    UNION ALL
    SELECT 'vehicle_telemetry', vehicle_id, telemetry_id::VARCHAR, event_time, odometer FROM vehicle_telemetry
    UNION ALL
    SELECT 'weather_frames', props.place, frame_id::VARCHAR,
           TRY_CAST(props.frame_time || if(regexp_matches(props.frame_time, ':.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ),
           props.overall_intensity
    FROM weather_frames
    UNION ALL
    SELECT if(message_type = 'interval_reading', 'meter_readings', 'meter_alerts'), meter_id, 'bus ' || bus_offset,
           event_time, if(message_type = 'interval_reading', energy_net_kwh, battery_voltage)
    FROM meter_messages WHERE reject_reason IS NULL
    UNION ALL
    SELECT 'vehicle_telemetry', vehicle_id, 'bus ' || bus_offset, event_time, odometer
    FROM vehicle_stream_ingest WHERE reject_reason IS NULL
    UNION ALL
    SELECT 'weather_frames', document ->> '$.properties.location', 'bus ' || bus_offset, event_time,
           TRY_CAST((document -> '$.properties.overall_intensity')::VARCHAR AS DOUBLE)
    FROM bus_documents WHERE topic = 'weather' AND event_time IS NOT NULL
)
SELECT table_name, entity_id, count(*) AS row_count, count(DISTINCT delivery) AS delivery_count,
       min(event_time) AS first_time, max(event_time) AS last_time, sum(measure) AS value_sum
FROM events GROUP BY ALL
