SELECT CASE WHEN gap > 600 THEN 'late' WHEN gap < -600 THEN 'ahead' ELSE 'on_time' END AS arrival,
       timezone('UTC', event_time)::DATE AS event_date, count(*) AS row_count, count(DISTINCT meter_id) AS meter_count,
       max(abs(gap)) AS max_gap_seconds
FROM (SELECT *, (epoch_us(enqueued_time) - epoch_us(event_time)) / 1e6 AS gap FROM meter_readings)
GROUP BY ALL
