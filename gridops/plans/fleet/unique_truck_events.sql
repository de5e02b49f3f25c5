-- uses: truck_events
SELECT DISTINCT ON (telemetry_id) * FROM truck_events
