SELECT meter_type, season, is_weekday, hour_of_day, count(*) AS meter_count, sum(readings)::BIGINT AS reading_count,
       avg(average) AS avg_power_kw, max(peak) AS peak_power_kw
FROM (
    SELECT meter_id, meter_type, ['winter', 'spring', 'summer', 'fall'][month(clock) % 12 // 3 + 1] AS season,
           isodow(clock) <= 5 AS is_weekday, hour(clock)::INT AS hour_of_day,
           count(*) AS readings, avg(active_power_kw) AS average, max(active_power_kw) AS peak
    FROM (SELECT *, timezone('UTC', event_time) AS clock FROM meter_readings) JOIN meters USING (meter_id)
    WHERE active_power_kw IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
