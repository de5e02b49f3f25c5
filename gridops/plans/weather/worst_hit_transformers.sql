-- uses: storm_affected_assets
SELECT asset_id AS transformer_id, rain_rate
FROM storm_affected_assets WHERE asset_type = 'transformer' AND asset_rank <= 10
