-- Trip ids under two or more vehicles.
-- DuckDB dialect, over views trip, drive, accel (and weather, score_requests).
SELECT trip_id, count(DISTINCT vehicle_id) AS n_vehicles, count(*) AS n_rows
FROM trip WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(DISTINCT vehicle_id) >= 2
