-- Rows and NULL-key rows of trip, drive and weather.
-- DuckDB dialect, over views trip, drive, accel (and weather, score_requests).
SELECT 'trip' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE vehicle_id IS NULL OR trip_id IS NULL OR datetime IS NULL) AS null_key_rows FROM trip
UNION ALL SELECT 'drive', count(*),
       count(*) FILTER (WHERE vehicle_id IS NULL OR trip_id IS NULL OR datetime IS NULL) FROM drive
UNION ALL SELECT 'weather', count(*), count(*) FILTER (WHERE obs_id IS NULL) FROM weather
