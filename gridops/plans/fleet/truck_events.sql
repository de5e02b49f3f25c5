-- Truck events with their text read as numbers.
SELECT *, (abs(lat) <= 90 AND abs(lon) <= 180) IS TRUE AS has_position
FROM (
    SELECT COLUMNS(* EXCLUDE (
               lat, lon, vehicle_speed, engine_rpm, accelerator_pedal_position, brake_pedal_position, engine_temp,
               fuel_level, transmission_gear_position
           )),
           TRY_CAST(regexp_extract(
               COLUMNS('^(lat|lon|vehicle_speed|engine_rpm|.*_pedal_position|engine_temp|fuel_level)$'),
               '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?)\s*$', 1
           ) AS DOUBLE),
           TRY_CAST(regexp_extract(transmission_gear_position, '^\s*([+-]?\d+)\s*$', 1) AS INT)
               AS transmission_gear_position
    FROM vehicle_telemetry
)
