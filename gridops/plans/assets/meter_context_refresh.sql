-- uses: wide_meters, meter_cells
SELECT * EXCLUDE (meter_id)
FROM wide_meters
JOIN (
    SELECT meter_id, min(cell_id) FILTER (level = 5) AS mtr_cell_5, min(cell_id) FILTER (level = 6) AS mtr_cell_6,
           min(cell_id) FILTER (level = 7) AS mtr_cell_7
    FROM meter_cells GROUP BY meter_id
) ON meter_id = mtr_meter_id
