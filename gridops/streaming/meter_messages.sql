-- uses: bus_documents
SELECT *, document -> 'telemetry' AS telemetry, telemetry ->> 'meter_id' AS meter_id,
       telemetry ->> 'message_type' AS message_type,
       CASE WHEN document IS NULL THEN 'bad_json'
            WHEN coalesce(meter_id, '') = '' THEN 'no_meter'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN (message_type IN ('interval_reading', 'last_gasp', 'battery_warning', 'outage_last_gasp')) IS NOT TRUE
            THEN 'unknown_type'
       END AS reject_reason,
       TRY_CAST((telemetry -> 'active_power_kw')::VARCHAR AS DOUBLE) AS active_power_kw,
       TRY_CAST((telemetry -> 'voltage_volts')::VARCHAR AS DOUBLE) AS voltage_volts,
       TRY_CAST((telemetry -> 'frequency_hz')::VARCHAR AS DOUBLE) AS frequency_hz,
       TRY_CAST((telemetry -> 'thd_current_percent')::VARCHAR AS DOUBLE) AS thd_current_percent,
       TRY_CAST((telemetry -> 'energy_delivered_kwh')::VARCHAR AS DOUBLE) AS energy_delivered_kwh,
       TRY_CAST((telemetry -> 'energy_net_kwh')::VARCHAR AS DOUBLE) AS energy_net_kwh,
       TRY_CAST((telemetry -> 'battery_voltage')::VARCHAR AS DOUBLE) AS battery_voltage,
       TRY_CAST((telemetry -> 'reactive_power_kvar')::VARCHAR AS DOUBLE) AS reactive_power_kvar,
       TRY_CAST((telemetry -> 'apparent_power_kva')::VARCHAR AS DOUBLE) AS apparent_power_kva,
       TRY_CAST((telemetry -> 'current_amps')::VARCHAR AS DOUBLE) AS current_amps,
       TRY_CAST((telemetry -> 'power_factor')::VARCHAR AS DOUBLE) AS power_factor,
       TRY_CAST((telemetry -> 'thd_voltage_percent')::VARCHAR AS DOUBLE) AS thd_voltage_percent,
       TRY_CAST((telemetry -> 'energy_received_kwh')::VARCHAR AS DOUBLE) AS energy_received_kwh,
       TRY_CAST((telemetry -> 'internal_temperature_c')::VARCHAR AS DOUBLE) AS internal_temperature_c,
       CASE (telemetry -> 'power_outage')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS power_outage
FROM bus_documents
WHERE topic = 'meter'
