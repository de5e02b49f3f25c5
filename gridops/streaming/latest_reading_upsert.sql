-- uses: all_readings
SELECT meter_id, event_time, origin, origin_id, active_power_kw, voltage_volts, energy_net_kwh, battery_voltage,
       power_outage
FROM all_readings
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY event_time DESC, origin = 'bus' DESC, origin_id DESC) = 1
