-- Each state-month's mean temperature against the state's normal for that calendar month.
SELECT state, year, month, avg_temp_f,
       avg(avg_temp_f) OVER (PARTITION BY state, month) AS normal_temp_f,
       CAST(avg_temp_f AS DOUBLE) - avg(avg_temp_f) OVER (PARTITION BY state, month) AS anomaly_f,
       count(avg_temp_f) OVER (PARTITION BY state, month) AS n_years
FROM weather_monthly WHERE avg_temp_f IS NOT NULL
