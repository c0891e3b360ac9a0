-- Rows, repeated rows and NULL trip ids of trip, drive and accel.
-- DuckDB dialect, over views trip, drive, accel (and weather, score_requests).
SELECT 'trip' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(c) FILTER (WHERE trip_id IS NULL), 0) AS BIGINT) AS null_trip_id_rows
FROM (SELECT vehicle_id, trip_id, datetime, velocity, received_at, count(*) AS c FROM trip GROUP BY ALL)
UNION ALL
SELECT 'drive' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(c) FILTER (WHERE trip_id IS NULL), 0) AS BIGINT) AS null_trip_id_rows
FROM (SELECT vehicle_id, trip_id, datetime, engine_coolant_temp, eng_load, fuel_level, iat, rpm, received_at, count(*) AS c FROM drive GROUP BY ALL)
UNION ALL
SELECT 'accel' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(c) FILTER (WHERE trip_id IS NULL), 0) AS BIGINT) AS null_trip_id_rows
FROM (SELECT trip_id, ft_sum_hard_brakes_10_flg_val, ft_sum_hard_brakes_3_flg_val, ft_cnt_vehicle_deaccel_val, ft_sum_time_deaccel_val, ft_cnt_vehicle_accel_val, ft_sum_hard_accel_10_flg_val, ft_sum_hard_accel_3_flg_val, ft_sum_time_accel_val, count(*) AS c FROM accel GROUP BY ALL)
