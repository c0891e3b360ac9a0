-- Station hours reported more than once, with the spread of each reading.
-- DuckDB dialect, over view weather.
SELECT station_code, observed_at, count(*) AS reports,
       max(temperature_c) - min(temperature_c) AS temperature_c_spread,
       max(precipitation_mm) - min(precipitation_mm) AS precipitation_mm_spread,
       max(wind_kph) - min(wind_kph) AS wind_kph_spread
FROM weather
GROUP BY station_code, observed_at
HAVING count(*) > 1
