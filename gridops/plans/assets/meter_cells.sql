-- Each meter's hexagonal cell per level, found by measuring to all centres around it.
SELECT meter_id, level, spacing, level || ':' || q || ':' || r AS cell_id,
       spacing * (q + r / 2) AS cell_longitude, spacing * r * sqrt(3) / 2 AS cell_latitude
FROM (
    SELECT *, round(latitude / (spacing * sqrt(3) / 2))::BIGINT + dr AS r,
           round(longitude / spacing - r / 2)::BIGINT + dq AS q
    FROM meters, (VALUES (5, 0.14::DOUBLE), (6, 0.053), (7, 0.02)) levels(level, spacing),
         range(-1, 2) near_rows(dr), range(-1, 2) near_columns(dq)
)
QUALIFY row_number() OVER (
    PARTITION BY meter_id, level ORDER BY (longitude - cell_longitude) ** 2 + (latitude - cell_latitude) ** 2
) = 1
