-- uses: meter_supply_quality
SELECT * FROM meter_supply_quality
