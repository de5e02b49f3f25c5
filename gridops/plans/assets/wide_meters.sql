-- The four asset tables side by side, with prefixed columns.
SELECT * EXCLUDE (trnsf_transformer_id, fdr_feeder_id, sub_substation_id)
FROM (SELECT COLUMNS('(.*)') AS 'mtr_\1' FROM meters)
LEFT JOIN (SELECT COLUMNS('(.*)') AS 'trnsf_\1' FROM transformers) ON trnsf_transformer_id = mtr_transformer_id
LEFT JOIN (SELECT COLUMNS('(.*)') AS 'fdr_\1' FROM feeders) ON fdr_feeder_id = trnsf_feeder_id
LEFT JOIN (SELECT COLUMNS('(.*)') AS 'sub_\1' FROM substations) ON sub_substation_id = fdr_substation_id
