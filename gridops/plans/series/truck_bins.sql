-- uses: truck_events
-- The occupied five-second bins of the truck report, before gaps are filled.
SELECT vehicle_id, time_bucket(INTERVAL 5 SECOND, event_time) AS bin_start,
       avg(engine_rpm) AS metric1, avg(vehicle_speed) AS metric2
FROM truck_events
WHERE event_time BETWEEN '2024-06-01 00:00:00Z' AND '2024-06-01 01:00:00Z'
GROUP BY ALL
