-- uses: outage_gasps, meter_paths
WITH traced AS (
    SELECT outage_id, count(*) AS gasps, count(DISTINCT meter_id) AS gasping_meters, min(event_time) AS first_gasp,
           max(event_time) AS last_gasp,
           CASE WHEN count(DISTINCT transformer_id) = 1 THEN 'transformer'
                WHEN count(DISTINCT feeder_id) = 1 AND count(feeder_id) = count(transformer_id) THEN 'feeder'
           END AS component_type,
           CASE component_type WHEN 'transformer' THEN min(transformer_id) WHEN 'feeder' THEN min(feeder_id) END
               AS component_id
    FROM outage_gasps LEFT JOIN meter_paths USING (meter_id)
    WHERE outage_id IS NOT NULL
    GROUP BY outage_id
)
SELECT outage_id, outage_type, start_time, coalesce(gasps, 0) AS gasp_count,
       coalesce(gasping_meters, 0) AS meter_count, first_gasp, last_gasp, component_type, component_id,
       CASE component_type
           WHEN 'transformer' THEN (SELECT count(*) FROM meter_paths WHERE transformer_id = component_id)
           WHEN 'feeder' THEN (SELECT count(*) FROM meter_paths WHERE feeder_id = component_id)
       END AS served_meters
FROM outage_events FULL JOIN traced USING (outage_id)
