-- Every registered meter with the ids and names above it; null above a broken link.
SELECT m.*, t.feeder_id, f.feeder_name, f.substation_id, s.substation_name
FROM meters m
LEFT JOIN transformers t ON t.transformer_id = m.transformer_id
LEFT JOIN feeders f ON f.feeder_id = t.feeder_id
LEFT JOIN substations s ON s.substation_id = f.substation_id
