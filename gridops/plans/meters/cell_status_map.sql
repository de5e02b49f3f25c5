-- uses: meter_cells
SELECT cell_id, cell_longitude, cell_latitude, count(*) AS meter_count,
       count(*) FILTER (last_time < TIMESTAMPTZ '2024-06-01 00:58:00Z') AS unresponsive_meters,
       unresponsive_meters / meter_count AS unresponsive_ratio,
       CASE WHEN unresponsive_meters > 0 THEN 'Red' ELSE 'Green' END AS cell_status
FROM (
    SELECT meter_id, max(event_time) AS last_time
    FROM meter_readings WHERE event_time <= TIMESTAMPTZ '2024-06-01 01:00:00Z' GROUP BY meter_id
) JOIN meter_cells USING (meter_id)
WHERE level = 5
GROUP BY cell_id, cell_longitude, cell_latitude
