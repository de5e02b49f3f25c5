-- uses: meter_cells
SELECT meter_id, max(event_time) AS last_seen,
       date_diff('minute', last_seen, TIMESTAMPTZ '2024-06-01 01:00:00Z') AS minutes_since_last,
       cell_id, cell_longitude, cell_latitude
FROM meter_readings JOIN meter_cells USING (meter_id)
WHERE level = 5 AND event_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z'
GROUP BY meter_id, cell_id, cell_longitude, cell_latitude
