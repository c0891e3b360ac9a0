-- Per vehicle and trip: speed, engine and paired rows and unpaired samples.
-- DuckDB dialect, over views trip, drive, accel (and weather, score_requests).
WITH s AS (
  SELECT vehicle_id, trip_id, datetime, count(*) AS ns FROM trip WHERE trip_id IS NOT NULL GROUP BY ALL
), e AS (
  SELECT vehicle_id, trip_id, datetime, count(*) AS ne FROM drive WHERE trip_id IS NOT NULL GROUP BY ALL
), k AS (
  SELECT coalesce(s.vehicle_id, e.vehicle_id) AS vehicle_id, coalesce(s.trip_id, e.trip_id) AS trip_id,
         coalesce(ns, 0) AS ns, coalesce(ne, 0) AS ne
  FROM s FULL OUTER JOIN e
    ON s.vehicle_id = e.vehicle_id AND s.trip_id = e.trip_id AND s.datetime = e.datetime
)
SELECT vehicle_id, trip_id, CAST(sum(ns) AS BIGINT) AS speed_rows, CAST(sum(ne) AS BIGINT) AS engine_rows,
       CAST(sum(ns * ne) AS BIGINT) AS paired_rows,
       CAST(sum(CASE WHEN ne = 0 THEN ns ELSE 0 END) AS BIGINT) AS unpaired_speed,
       CAST(sum(CASE WHEN ns = 0 THEN ne ELSE 0 END) AS BIGINT) AS unpaired_engine
FROM k GROUP BY vehicle_id, trip_id
