-- Trips with speed samples received more than an hour after their time.
-- DuckDB dialect, over views trip, drive, accel (and weather, score_requests).
SELECT vehicle_id, trip_id, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(datetime) > 3600000000) AS late_rows,
       max((epoch_us(received_at) - epoch_us(datetime)) / 1e6)::DOUBLE AS max_delay_s
FROM trip WHERE trip_id IS NOT NULL
GROUP BY vehicle_id, trip_id
HAVING count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(datetime) > 3600000000) > 0
