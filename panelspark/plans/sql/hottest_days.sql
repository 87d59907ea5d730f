-- The ten hottest state-days by daily high.
SELECT CAST(row_number() OVER (ORDER BY temperature_max_f DESC, date, state) AS INTEGER) AS rank,
       date, state, temperature_max_f
FROM weather_daily WHERE temperature_max_f IS NOT NULL
ORDER BY temperature_max_f DESC, date, state LIMIT 10
