SELECT * FROM meter_readings
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY event_time DESC, reading_id DESC) = 1
