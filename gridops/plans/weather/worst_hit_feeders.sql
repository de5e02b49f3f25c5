-- uses: storm_affected_assets
SELECT asset_id AS feeder_id, rain_rate
FROM storm_affected_assets WHERE asset_type = 'feeder' AND asset_rank <= 5
