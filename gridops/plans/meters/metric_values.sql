-- One row per reading and metric, nulls included.
SELECT meter_id, metric, meter_id || '-' || metric AS tag, event_time, value
FROM meter_readings UNPIVOT INCLUDE NULLS (value FOR metric IN (
    active_power_kw, reactive_power_kvar, apparent_power_kva, current_amps, voltage_volts, power_factor,
    frequency_hz, thd_voltage_percent, thd_current_percent, energy_delivered_kwh, energy_received_kwh,
    energy_net_kwh, battery_voltage, internal_temperature_c
))
