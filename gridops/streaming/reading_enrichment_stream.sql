-- uses: meter_paths
SELECT reading_id, meter_id, event_time, energy_net_kwh, service_class, transformer_id, feeder_id, feeder_name,
       substation_id, substation_name
FROM meter_readings LEFT JOIN meter_paths USING (meter_id)
