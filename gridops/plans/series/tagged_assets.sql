-- uses: meter_paths, tag_metadata
SELECT meter_id, transformer_id, feeder_id, substation_id, count(*)::INT AS tag_count,
       list(tag ORDER BY tag) AS tag_list
FROM meter_paths JOIN tag_metadata ON meter = meter_id
GROUP BY ALL
