-- Each moving trip with its station's latest observation of the six hours before departure, or why it has none.
-- DuckDB dialect, over views trip, drive, trip_station and weather.
WITH trips AS (
  SELECT t.vehicle_id, t.trip_id, min(t.datetime) AS min_time
  FROM trip t
  JOIN drive d ON t.vehicle_id = d.vehicle_id AND t.trip_id = d.trip_id AND t.datetime = d.datetime
  GROUP BY t.vehicle_id, t.trip_id
  HAVING max(t.velocity) > 0
), stations AS (
  SELECT vehicle_id, trip_id, count(DISTINCT station_code) AS named, any_value(station_code) AS code
  FROM trip_station
  GROUP BY vehicle_id, trip_id
), placed AS (
  SELECT trips.*, coalesce(named, 0) AS named, CASE WHEN named = 1 THEN code END AS station_code
  FROM trips LEFT JOIN stations USING (vehicle_id, trip_id)
), ranked AS (
  SELECT p.vehicle_id, p.trip_id, w.*,
         (epoch_us(p.min_time) - epoch_us(w.observed_at)) / 3600000000.0::DOUBLE AS age_h,
         row_number() OVER (PARTITION BY p.vehicle_id, p.trip_id ORDER BY w.observed_at DESC, w.obs_id DESC) AS place
  FROM placed p
  JOIN weather w ON w.station_code = p.station_code
    AND w.observed_at BETWEEN p.min_time - INTERVAL 6 HOUR AND p.min_time
)
SELECT p.vehicle_id, p.trip_id,
       CASE WHEN named = 0 THEN 'no_station'
            WHEN named > 1 THEN 'several_stations'
            WHEN p.station_code NOT IN (SELECT station_code FROM weather WHERE station_code IS NOT NULL) THEN 'unknown_station'
            WHEN r.place IS NULL THEN 'no_report'
            ELSE 'matched' END AS outcome,
       p.station_code, r.obs_id, r.age_h, r.temperature_c, r.precipitation_mm, r.wind_kph, r.conditions
FROM placed p
LEFT JOIN ranked r ON r.vehicle_id = p.vehicle_id AND r.trip_id = p.trip_id AND r.place = 1
