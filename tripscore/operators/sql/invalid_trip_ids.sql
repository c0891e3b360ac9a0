-- Trip ids that are not 32 lower-case hex digits, per table.
-- DuckDB dialect, over views trip, drive, accel (and weather, score_requests).
SELECT 'trip' AS table_name, trip_id, count(*) AS rows FROM trip WHERE trip_id IS NOT NULL AND NOT regexp_full_match(trip_id, '[0-9a-f]{32}') GROUP BY trip_id
UNION ALL
SELECT 'drive' AS table_name, trip_id, count(*) AS rows FROM drive WHERE trip_id IS NOT NULL AND NOT regexp_full_match(trip_id, '[0-9a-f]{32}') GROUP BY trip_id
UNION ALL
SELECT 'accel' AS table_name, trip_id, count(*) AS rows FROM accel WHERE trip_id IS NOT NULL AND NOT regexp_full_match(trip_id, '[0-9a-f]{32}') GROUP BY trip_id
