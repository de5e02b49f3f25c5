-- uses: outage_signals
WITH marked AS (
    SELECT *, lag(event_time) OVER (PARTITION BY meter_id ORDER BY event_time) AS previous_time,
           event_time > previous_time + INTERVAL 2 MINUTE AS begins
    FROM outage_signals WHERE abs(epoch_us(event_time) - epoch_us(enqueued_time)) <= 600000000
)
SELECT meter_id, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS signal_count,
       count(*) FILTER (is_gasp) AS gasp_count
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY meter_id ORDER BY event_time) AS episode FROM marked)
GROUP BY meter_id, episode
