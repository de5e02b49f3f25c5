-- uses: all_readings, meter_paths
WITH stages (stage, clock) AS (
    VALUES ('stored', TIMESTAMPTZ '2024-06-01 01:00:00Z'), ('live', TIMESTAMPTZ '2024-06-01 01:10:00Z')
), staged AS (
    SELECT * FROM stages JOIN all_readings ON stage = 'live' OR origin = 'stored'
), tag_values AS (
    SELECT stage, clock, metric, meter_id || '-' || metric AS tag, event_time, value
    FROM staged UNPIVOT (value FOR metric IN (
        active_power_kw, reactive_power_kvar, apparent_power_kva, current_amps, voltage_volts, power_factor,
        frequency_hz, thd_voltage_percent, thd_current_percent, energy_delivered_kwh, energy_received_kwh,
        energy_net_kwh, battery_voltage, internal_temperature_c
    ))
), known AS (
    SELECT stage, tag, epoch_us(event_time) // 60000000 AS t, avg(value) AS value FROM tag_values
    WHERE metric IN ('active_power_kw', 'voltage_volts') AND event_time BETWEEN clock - INTERVAL 1 HOUR AND clock
    GROUP BY ALL
), grid AS (
    SELECT stage, tag, unnest(generate_series(min(t), max(t))) AS t FROM known GROUP BY stage, tag
), explored AS (
    SELECT stage, event_time, energy_net_kwh FROM staged JOIN meter_paths USING (meter_id)
    WHERE service_class IN ('Residential', 'Commercial') AND city <> '' AND feeder_name IS DISTINCT FROM 'Circuit A'
      AND event_time >= clock - INTERVAL 12 HOUR
)
(SELECT stage, 'latest' AS query_name, meter_id AS item_id, event_time AS item_time, active_power_kw AS item_value
 FROM staged
 QUALIFY row_number() OVER (PARTITION BY stage, meter_id ORDER BY event_time DESC, origin, origin_id DESC) = 1)
UNION ALL
SELECT stage, 'summary', meter_id, NULL, sum(energy_net_kwh) FROM staged
WHERE event_time BETWEEN clock - INTERVAL 1 HOUR AND clock GROUP BY stage, meter_id
UNION ALL
SELECT stage, 'tags', tag, max(event_time), count(*) FROM tag_values GROUP BY stage, tag
UNION ALL
SELECT stage, 'bin_step', '1hour', NULL, 60 FROM stages
UNION ALL
SELECT g.stage, 'series', g.tag, to_timestamp(60 * g.t),
       if(a.t = b.t, a.value, a.value + (b.value - a.value) * (g.t - a.t) / (b.t - a.t))
FROM grid g
ASOF JOIN known a ON a.stage = g.stage AND a.tag = g.tag AND a.t <= g.t
ASOF JOIN known b ON b.stage = g.stage AND b.tag = g.tag AND b.t >= g.t
UNION ALL
SELECT stage, 'exploration', 'card', NULL, sum(energy_net_kwh) FROM stages LEFT JOIN explored USING (stage)
GROUP BY stage
UNION ALL
SELECT stage, 'exploration', 'trend', date_trunc('minute', event_time) AS minute_start, sum(energy_net_kwh)
FROM explored GROUP BY stage, minute_start
