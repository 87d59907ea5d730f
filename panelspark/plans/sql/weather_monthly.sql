-- One row per state-month of daily weather; means rounded half away from zero from exact cents.
SELECT state, year, month,
       CAST(CASE WHEN n_max = 0 THEN NULL WHEN s_max >= 0 THEN (2 * s_max + n_max) // (2 * n_max)
                 ELSE -((-2 * s_max + n_max) // (2 * n_max)) END / 100 AS DECIMAL(10,2)) AS avg_temp_max_f,
       CAST(CASE WHEN n_min = 0 THEN NULL WHEN s_min >= 0 THEN (2 * s_min + n_min) // (2 * n_min)
                 ELSE -((-2 * s_min + n_min) // (2 * n_min)) END / 100 AS DECIMAL(10,2)) AS avg_temp_min_f,
       CAST(CASE WHEN n_avg = 0 THEN NULL WHEN s_avg >= 0 THEN (2 * s_avg + n_avg) // (2 * n_avg)
                 ELSE -((-2 * s_avg + n_avg) // (2 * n_avg)) END / 100 AS DECIMAL(10,2)) AS avg_temp_f,
       highest_temp_f, lowest_temp_f, total_precipitation_inches, total_snowfall_inches,
       CAST(CASE WHEN n_wind = 0 THEN NULL WHEN s_wind >= 0 THEN (2 * s_wind + n_wind) // (2 * n_wind)
                 ELSE -((-2 * s_wind + n_wind) // (2 * n_wind)) END / 100 AS DECIMAL(10,2)) AS avg_wind_speed_mph,
       days_with_precipitation, days_with_snow, ingested_at,
       CAST(current_timestamp AS TIMESTAMP) AS transformed_at
FROM (
  SELECT state, year, month,
         CAST(sum(temperature_max_f) * 100 AS HUGEINT) AS s_max, count(temperature_max_f) AS n_max,
         CAST(sum(temperature_min_f) * 100 AS HUGEINT) AS s_min, count(temperature_min_f) AS n_min,
         CAST(sum(temperature_avg_f) * 100 AS HUGEINT) AS s_avg, count(temperature_avg_f) AS n_avg,
         CAST(sum(wind_speed_avg_mph) * 100 AS HUGEINT) AS s_wind, count(wind_speed_avg_mph) AS n_wind,
         max(temperature_max_f) AS highest_temp_f, min(temperature_min_f) AS lowest_temp_f,
         CAST(sum(precipitation_inches) AS DECIMAL(10,2)) AS total_precipitation_inches,
         CAST(sum(snowfall_inches) AS DECIMAL(10,2)) AS total_snowfall_inches,
         CAST(count(*) FILTER (WHERE precipitation_inches > 0) AS BIGINT) AS days_with_precipitation,
         CAST(count(*) FILTER (WHERE snowfall_inches > 0) AS BIGINT) AS days_with_snow,
         max(ingested_at) AS ingested_at
  FROM weather_daily
  GROUP BY state, year, month
) m
