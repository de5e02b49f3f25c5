-- uses: timely_readings
WITH samples AS (
    SELECT meter_id, event_time, arg_max(thd_current_percent, reading_id) AS thd
    FROM timely_readings WHERE thd_current_percent IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (thd <= 7.5) OVER (PARTITION BY meter_id ORDER BY event_time) AS lows_so_far FROM samples
), highs AS (
    SELECT *, min(event_time) OVER (PARTITION BY meter_id, lows_so_far) AS episode_start FROM numbered WHERE thd > 7.5
)
SELECT meter_id, episode_start, min(event_time) AS alert_time, arg_min(thd, event_time) AS thd_current_percent
FROM highs
WHERE event_time >= episode_start + INTERVAL 10 MINUTE
GROUP BY ALL
