-- uses: all_readings
WITH tag_values AS (
    SELECT meter_id || '-' || metric AS tag, event_time, value
    FROM all_readings UNPIVOT (value FOR metric IN (
        active_power_kw, reactive_power_kvar, apparent_power_kva, current_amps, voltage_volts, power_factor,
        frequency_hz, thd_voltage_percent, thd_current_percent, energy_delivered_kwh, energy_received_kwh,
        energy_net_kwh, battery_voltage, internal_temperature_c
    ))
), requests (look_back, days, step_seconds) AS (
    VALUES ('2days', 2, 600), ('30days', 30, 7200), ('365days', 365, 86400)
)
SELECT look_back, tag, to_timestamp(epoch_us(event_time) // 1000000 // step_seconds * step_seconds) AS bin_start,
       step_seconds::BIGINT AS step_seconds, count(*) AS value_count, sum(value) AS sum_value,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM tag_values, requests
WHERE epoch_us(TIMESTAMPTZ '2024-06-01 01:05:30Z') - epoch_us(event_time) BETWEEN 0 AND days * 86400000000
GROUP BY ALL
