-- Station observations reported with more than one distinct value.
SELECT station, day AS date, datatype, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day FROM weather_obs) o
WHERE day IS NOT NULL AND value IS NOT NULL
GROUP BY station, day, datatype HAVING count(DISTINCT value) > 1
