-- uses: meter_paths, latest_reading_upsert
WITH loads AS (
    SELECT feeder_id, f.substation_id, if(max_load_kw > 0, max_load_kw, NULL) AS rating, count(*) AS meter_count,
           count(*) - count(r.meter_id) AS unresponsive_meters, coalesce(sum(active_power_kw), 0) AS load_kw
    FROM meter_paths m JOIN feeders f USING (feeder_id)
    LEFT JOIN latest_reading_upsert r ON r.meter_id = m.meter_id AND event_time >= TIMESTAMPTZ '2024-06-01 01:08:00Z'
    GROUP BY ALL
)
SELECT * EXCLUDE (rating), load_kw / rating AS utilisation,
       utilisation - sum(load_kw) FILTER (rating > 0) OVER shared / sum(rating) OVER shared AS imbalance
FROM loads WINDOW shared AS (PARTITION BY substation_id)
