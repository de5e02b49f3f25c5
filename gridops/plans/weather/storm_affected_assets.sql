-- uses: transformers_in_latest_storm
SELECT *, (row_number() OVER (PARTITION BY asset_type ORDER BY rain_rate DESC NULLS LAST, asset_id))::INT AS asset_rank
FROM (
    SELECT 'transformer' AS asset_type, transformer_id AS asset_id, rain_rate, 1 AS affected_transformers
    FROM transformers_in_latest_storm
    UNION ALL
    SELECT 'feeder', feeder_id, max(rain_rate), count(*) FROM transformers_in_latest_storm GROUP BY feeder_id
)
