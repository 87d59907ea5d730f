-- Per state, days from each observation's day to its load date.
SELECT state, count(*) AS rows, CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag > 30) AS late_rows,
       CAST(count(*) FILTER (WHERE lag > 30) AS DOUBLE) / count(*) AS late_share
FROM (
  SELECT state, CAST(timezone('UTC', ingested_at) AS DATE) - day AS lag
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day FROM weather_obs) o
  WHERE day IS NOT NULL
) t
GROUP BY state
