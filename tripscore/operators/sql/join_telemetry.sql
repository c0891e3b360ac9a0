-- Exact-time pairs of speed and engine samples.
-- DuckDB dialect, over views trip, drive, accel (and weather, score_requests).
WITH pairs AS (
  SELECT t.vehicle_id, t.trip_id, t.datetime, t.velocity,
         d.engine_coolant_temp, d.eng_load, d.fuel_level, d.iat, d.rpm
  FROM trip t
  JOIN drive d
    ON t.vehicle_id = d.vehicle_id AND t.trip_id = d.trip_id AND t.datetime = d.datetime
)
SELECT vehicle_id, trip_id, datetime, velocity, engine_coolant_temp, eng_load, fuel_level, iat, rpm FROM pairs
