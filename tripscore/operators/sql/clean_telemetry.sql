-- One sample per trip and second, each trip under the vehicle that covers most of its seconds.
-- DuckDB dialect, over views trip and drive.
WITH samples AS (
  SELECT trip_id, vehicle_id, date_trunc('second', datetime) AS datetime, received_at, 'velocity' AS name,
         CASE WHEN velocity <> 655.35 THEN velocity END AS value
  FROM trip WHERE trip_id IS NOT NULL
  UNION ALL
  SELECT trip_id, vehicle_id, date_trunc('second', datetime), received_at, unnest(['engine_coolant_temp', 'eng_load', 'fuel_level', 'iat', 'rpm']),
         unnest([engine_coolant_temp, eng_load, fuel_level, iat, rpm])
  FROM drive WHERE trip_id IS NOT NULL
), owners AS (
  SELECT trip_id, vehicle_id
  FROM samples
  GROUP BY trip_id, vehicle_id
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY count(DISTINCT datetime) DESC, vehicle_id) = 1
), ranked AS (
  SELECT trip_id, datetime, name, CASE WHEN isfinite(value) THEN value END AS usable,
         row_number() OVER (PARTITION BY trip_id, datetime, name ORDER BY usable IS NULL, received_at DESC, usable DESC) AS place
  FROM samples
)
SELECT o.vehicle_id, r.trip_id, r.datetime,
       max(usable) FILTER (name = 'velocity') AS velocity,
       max(usable) FILTER (name = 'engine_coolant_temp') AS engine_coolant_temp,
       max(usable) FILTER (name = 'eng_load') AS eng_load,
       max(usable) FILTER (name = 'fuel_level') AS fuel_level,
       max(usable) FILTER (name = 'iat') AS iat,
       max(usable) FILTER (name = 'rpm') AS rpm
FROM ranked r JOIN owners o USING (trip_id)
WHERE place = 1
GROUP BY o.vehicle_id, r.trip_id, r.datetime
