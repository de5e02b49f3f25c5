SELECT * FROM meter_readings
WHERE event_time BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00Z' AND TIMESTAMPTZ '2024-06-01 01:00:00Z'
