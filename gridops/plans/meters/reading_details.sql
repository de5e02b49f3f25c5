-- uses: readings_last_hour
SELECT * EXCLUDE (
           reading_id, enqueued_time, processed_time, source_system, interval_minutes, sequence_number,
           data_quality, firmware_version
       ),
       (thd_voltage_percent > 2.5) IS TRUE AS thd_voltage_high, (thd_current_percent > 5) IS TRUE AS thd_current_high
FROM readings_last_hour
