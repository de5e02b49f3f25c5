WITH samples AS (
    SELECT meter_id, event_time, arg_max(thd_current_percent, reading_id) AS thd
    FROM meter_readings WHERE thd_current_percent IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (thd <= 7.5) OVER by_time AS lows_so_far, lag(thd) OVER by_time AS previous,
           lead(event_time) OVER by_time AS next_time
    FROM samples WINDOW by_time AS (PARTITION BY meter_id ORDER BY event_time)
)
SELECT meter_id, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS reading_count,
       max(thd) AS peak_thd, first(previous ORDER BY event_time) AS previous_thd,
       last(next_time ORDER BY event_time) AS cleared_time,
       episode_end >= episode_start + INTERVAL 10 MINUTE AS is_sustained
FROM numbered
WHERE thd > 7.5
GROUP BY meter_id, lows_so_far
