-- uses: wide_meters
SELECT meter_id, attribute_name, attribute_value
FROM (
    SELECT mtr_meter_id AS meter_id, COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (
            printf('%.6f', mtr_latitude) AS mtr_latitude, printf('%.6f', mtr_longitude) AS mtr_longitude,
            printf('%.6f', trnsf_latitude) AS trnsf_latitude, printf('%.6f', trnsf_longitude) AS trnsf_longitude,
            printf('%.6f', sub_latitude) AS sub_latitude, printf('%.6f', sub_longitude) AS sub_longitude,
            printf('%.6f', fdr_length_miles) AS fdr_length_miles
        )
        FROM wide_meters
    )
) UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (COLUMNS(* EXCLUDE (meter_id))))
