-- uses: readings_last_hour
SELECT service_class, date_trunc('minute', event_time) AS minute_start, round(sum(energy_net_kwh), 2) AS energy_net_kwh
FROM readings_last_hour JOIN meters USING (meter_id)
GROUP BY ALL
