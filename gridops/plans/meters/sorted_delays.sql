-- All delays of each source and stage in order, from which exact percentiles can be read.
SELECT source_system, stage, list(seconds ORDER BY seconds) AS ordered
FROM (
    SELECT source_system, (epoch_us(enqueued_time) - epoch_us(event_time)) / 1e6 AS transit,
           (epoch_us(processed_time) - epoch_us(enqueued_time)) / 1e6 AS processing,
           (epoch_us(processed_time) - epoch_us(event_time)) / 1e6 AS total
    FROM meter_readings
) UNPIVOT (seconds FOR stage IN (transit, processing, total))
GROUP BY ALL
