-- Per-trip aggregates of trips whose top paired speed is above zero.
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
)
SELECT vehicle_id, trip_id, min_time, max_time, max_velocity, avg_velocity, max_coolant_temp, max_eng_load, max_fuel_level, min_fuel_level, max_iat, min_iat, max_rpm FROM per_trip WHERE max_velocity > 0
