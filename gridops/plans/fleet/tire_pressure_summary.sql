-- uses: unique_truck_events
SELECT vehicle_id, tire, count(*) AS sample_count, min(psi) AS min_psi, max(psi) AS max_psi, avg(psi) AS avg_psi,
       arg_min(psi, (event_time, telemetry_id)) AS first_psi, arg_max(psi, (event_time, telemetry_id)) AS last_psi
FROM (
    SELECT *, unnest(map_keys(tire_pressure)) AS tire, unnest(map_values(tire_pressure)) AS psi
    FROM unique_truck_events
)
WHERE psi IS NOT NULL
GROUP BY ALL
