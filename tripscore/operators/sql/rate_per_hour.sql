-- Every brake and acceleration count per hour of driving, per moving trip and count row.
-- DuckDB dialect, over views trip, drive, accel (and weather, score_requests).
WITH pairs AS (
  SELECT t.vehicle_id, t.trip_id, t.datetime, t.velocity,
         d.engine_coolant_temp, d.eng_load, d.fuel_level, d.iat, d.rpm
  FROM trip t
  JOIN drive d
    ON t.vehicle_id = d.vehicle_id AND t.trip_id = d.trip_id AND t.datetime = d.datetime
),
per_trip AS (
  SELECT vehicle_id, trip_id,
         min(datetime) AS min_time, max(datetime) AS max_time,
         max(velocity) + 0.0 AS max_velocity, avg(velocity) AS avg_velocity,
         max(engine_coolant_temp) + 0.0 AS max_coolant_temp, max(eng_load) + 0.0 AS max_eng_load,
         max(fuel_level) + 0.0 AS max_fuel_level, min(fuel_level) + 0.0 AS min_fuel_level,
         max(iat) + 0.0 AS max_iat, min(iat) + 0.0 AS min_iat, max(rpm) + 0.0 AS max_rpm
  FROM pairs
  GROUP BY vehicle_id, trip_id
),
timed AS (
  SELECT vehicle_id, trip_id, (epoch_us(max_time) - epoch_us(min_time)) / 3600000000.0::DOUBLE AS h
  FROM per_trip WHERE max_velocity > 0
)
SELECT b.vehicle_id, b.trip_id, b.h AS duration_h,
       CASE WHEN h > 0 THEN a.ft_sum_hard_brakes_10_flg_val / h END AS ft_sum_hard_brakes_10_flg_val,
       CASE WHEN h > 0 THEN a.ft_sum_hard_brakes_3_flg_val / h END AS ft_sum_hard_brakes_3_flg_val,
       CASE WHEN h > 0 THEN a.ft_cnt_vehicle_deaccel_val / h END AS ft_cnt_vehicle_deaccel_val,
       CASE WHEN h > 0 THEN a.ft_sum_time_deaccel_val / h END AS ft_sum_time_deaccel_val,
       CASE WHEN h > 0 THEN a.ft_cnt_vehicle_accel_val / h END AS ft_cnt_vehicle_accel_val,
       CASE WHEN h > 0 THEN a.ft_sum_hard_accel_10_flg_val / h END AS ft_sum_hard_accel_10_flg_val,
       CASE WHEN h > 0 THEN a.ft_sum_hard_accel_3_flg_val / h END AS ft_sum_hard_accel_3_flg_val,
       CASE WHEN h > 0 THEN a.ft_sum_time_accel_val / h END AS ft_sum_time_accel_val
FROM timed b JOIN accel a ON a.trip_id = b.trip_id
