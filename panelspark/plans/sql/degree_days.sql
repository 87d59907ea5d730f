-- Heating and cooling degree days (base 65) per state-month from daily mean temperatures.
SELECT state, year, month,
       CAST(sum(greatest(65.00 - temperature_avg_f, 0)) AS DECIMAL(12,2)) AS heating_degree_days,
       CAST(sum(greatest(temperature_avg_f - 65.00, 0)) AS DECIMAL(12,2)) AS cooling_degree_days,
       count(temperature_avg_f) AS days_used
FROM weather_daily GROUP BY state, year, month
