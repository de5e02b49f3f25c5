-- uses: transformers_in_zones, frame_times, meter_paths
WITH hits AS (
    SELECT *, date_trunc('minute', frame_time) AS minute_start
    FROM transformers_in_zones
    WHERE frame_time IN (SELECT max(frame_time) FROM frame_times GROUP BY date_trunc('minute', frame_time))
), assets AS (
    SELECT minute_start, 'transformer_outage' AS outage_type, transformer_id AS component_id,
           max(rain_rate) AS rain_rate, 10 AS kept
    FROM hits GROUP BY ALL
    UNION ALL
    SELECT minute_start, 'feeder_outage', feeder_id, max(rain_rate), 5 FROM hits GROUP BY ALL
)
SELECT minute_start, outage_type, component_id, rain_rate, 'high' AS priority,
       (
           SELECT count(*) FROM meter_paths
           WHERE component_id = if(outage_type = 'feeder_outage', feeder_id, transformer_id)
       ) AS meter_count,
       concat_ws('/', epoch(minute_start)::BIGINT, outage_type, component_id) AS outage_id
FROM assets
QUALIFY row_number() OVER (
    PARTITION BY minute_start, outage_type ORDER BY rain_rate DESC NULLS LAST, component_id
) <= kept
