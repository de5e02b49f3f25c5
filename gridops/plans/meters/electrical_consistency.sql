SELECT reading_id, meter_id, event_time, apparent_power_kva / nullif(s, 0) AS apparent_ratio,
       reactive_power_kvar / nullif(sqrt(s * s - p * p), 0) AS reactive_ratio,
       CASE WHEN voltage > 0 THEN current_amps / nullif(s * 1000 / voltage / if(phases = 1, 1, sqrt(3)), 0) END
           AS current_ratio,
       energy_net_kwh - (energy_delivered_kwh - energy_received_kwh) AS net_error_kwh
FROM (
    SELECT DISTINCT *, abs(active_power_kw) AS p,
           CASE WHEN power_factor > 0 AND power_factor <= 1 THEN p / power_factor END AS s
    FROM meter_readings
) JOIN meters USING (meter_id)
