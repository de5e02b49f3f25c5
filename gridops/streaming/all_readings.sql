-- uses: meter_messages
-- The stored readings and the good ones on the bus.
SELECT *, 'stored' AS origin, reading_id AS origin_id FROM meter_readings
UNION ALL BY NAME
SELECT *, 'bus' AS origin, bus_offset AS origin_id
FROM meter_messages WHERE reject_reason IS NULL AND message_type = 'interval_reading'
