-- Each state's month with the highest mean daily high, earliest on ties.
SELECT state, year, month, avg_temp_max_f FROM (
  SELECT state, year, month, avg_temp_max_f,
         row_number() OVER (PARTITION BY state ORDER BY avg_temp_max_f DESC, year, month) AS rn
  FROM weather_monthly WHERE avg_temp_max_f IS NOT NULL
) t WHERE rn = 1
