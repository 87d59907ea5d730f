-- Days observed, days missing and stations reporting per state-month of daily weather.
SELECT d.state, d.year, d.month, d.days_observed,
       CAST(day(last_day(make_date(d.year, d.month, 1))) AS INTEGER) AS days_in_month,
       day(last_day(make_date(d.year, d.month, 1))) - d.days_observed AS missing_days,
       coalesce(s.stations, 0) AS stations
FROM (SELECT state, year, month, count(*) AS days_observed FROM weather_daily GROUP BY 1, 2, 3) d
LEFT JOIN (
  SELECT state, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         count(DISTINCT station) AS stations
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day FROM weather_obs) o
  WHERE day IS NOT NULL GROUP BY 1, 2, 3
) s ON s.state = d.state AND s.year = d.year AND s.month = d.month
