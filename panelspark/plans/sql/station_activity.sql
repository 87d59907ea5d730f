-- Per station: rows, valid days, first and last day, elements, and whether it is listed.
SELECT a.station, a.rows, a.days, a.first_day, a.last_day, a.elements,
       coalesce(l.listed, false) AS listed
FROM (
  SELECT station, count(*) AS rows, count(DISTINCT day) AS days, min(day) AS first_day,
         max(day) AS last_day, count(DISTINCT datatype) AS elements
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day FROM weather_obs) o
  GROUP BY station
) a
LEFT JOIN (SELECT DISTINCT station, true AS listed FROM stations) l ON l.station = a.station
