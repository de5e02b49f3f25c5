SELECT * FROM meter_readings WHERE abs(epoch_us(event_time) - epoch_us(enqueued_time)) <= 600000000
