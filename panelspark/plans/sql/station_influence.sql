-- How each station's daily highs compare with those of the other stations of its state.
WITH highs AS (
  SELECT state, station, substr(date, 1, 10) AS day, max(value) AS high FROM weather_obs
  WHERE datatype = 'TMAX' AND value IS NOT NULL AND station IS NOT NULL
    AND regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL
  GROUP BY ALL
), others AS (
  SELECT a.state, a.station, a.day, a.high, max(b.high) AS top, avg(b.high) AS mean
  FROM highs a LEFT JOIN highs b ON a.state = b.state AND a.day = b.day AND a.station <> b.station GROUP BY ALL
)
SELECT state, station, count(*) AS days, count(mean) AS shared_days, count(*) FILTER (high > top) AS leading_days, avg(high - mean) AS mean_gap
FROM others GROUP BY state, station
