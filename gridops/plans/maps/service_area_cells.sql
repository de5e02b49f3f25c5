-- uses: meter_cells, outage_signals
WITH dark AS (
    SELECT meter_id FROM outage_signals s
    WHERE event_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z' AND NOT EXISTS (
        SELECT 1 FROM meter_readings r
        WHERE r.meter_id = s.meter_id AND NOT r.power_outage
          AND r.event_time > s.event_time AND r.event_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z'
    )
)
SELECT cell_id, if(meter_id IN (SELECT meter_id FROM dark), 'outage', 'healthy') AS cell_status,
       count(*) AS meter_count,
       [[cell_longitude + 0.02 / sqrt(3) * cos(radians(angle)), cell_latitude + 0.02 / sqrt(3) * sin(radians(angle))]
        FOR angle IN [30, 90, 150, 210, 270, 330, 30]] AS polygon
FROM meter_cells
WHERE level = 7
GROUP BY cell_id, cell_status, cell_longitude, cell_latitude
