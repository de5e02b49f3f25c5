-- uses: meter_paths, transformers_in_latest_storm
SELECT meter_id, transformer_id, feeder_id,
       if(transformer_id IN (SELECT transformer_id FROM transformers_in_latest_storm), 'transformer', 'feeder')
           AS reached_by,
       communication_type IN ('RF Mesh', 'Cellular') AS backup_power_available
FROM meter_paths
WHERE feeder_id IN (SELECT feeder_id FROM transformers_in_latest_storm)
