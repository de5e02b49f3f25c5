-- uses: meter_summary
SELECT figure, figure_value
FROM (
    SELECT count(*)::DOUBLE AS active_meter_count,
           (count(*) FILTER (is_unresponsive))::DOUBLE AS unresponsive_meter_count,
           round(sum(energy_delivered_kwh), 2) AS energy_delivered_kwh, round(sum(energy_net_kwh), 2) AS energy_net_kwh,
           min(min_frequency_hz) AS min_frequency_hz, max(max_frequency_hz) AS max_frequency_hz
    FROM meter_summary
) UNPIVOT INCLUDE NULLS (figure_value FOR figure IN (COLUMNS(*)))
