-- One row per state-day: per-element maxima typed through their shortest decimal text.
SELECT day AS date, state, tmax AS temperature_max_f, tmin AS temperature_min_f,
       prcp AS precipitation_inches, awnd AS wind_speed_avg_mph, snow AS snowfall_inches,
       tavg AS temperature_avg_f_reported, ingested_at,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       coalesce(tavg, CAST((tmax + tmin) * 0.5 AS DECIMAL(10,2))) AS temperature_avg_f,
       CAST(current_timestamp AS TIMESTAMP) AS transformed_at
FROM (
  SELECT day, state,
         TRY_CAST(CAST(max(value) FILTER (WHERE datatype = 'TMAX') AS VARCHAR) AS DECIMAL(10,2)) AS tmax,
         TRY_CAST(CAST(max(value) FILTER (WHERE datatype = 'TMIN') AS VARCHAR) AS DECIMAL(10,2)) AS tmin,
         TRY_CAST(CAST(coalesce(max(value) FILTER (WHERE datatype = 'PRCP'), 0.0) AS VARCHAR) AS DECIMAL(10,2)) AS prcp,
         TRY_CAST(CAST(coalesce(max(value) FILTER (WHERE datatype = 'AWND'), 0.0) AS VARCHAR) AS DECIMAL(10,2)) AS awnd,
         TRY_CAST(CAST(coalesce(max(value) FILTER (WHERE datatype = 'SNOW'), 0.0) AS VARCHAR) AS DECIMAL(10,2)) AS snow,
         TRY_CAST(CAST(max(value) FILTER (WHERE datatype = 'TAVG') AS VARCHAR) AS DECIMAL(10,2)) AS tavg,
         max(timezone('UTC', ingested_at)) AS ingested_at
  FROM (
    SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
           state, datatype, value, ingested_at
    FROM weather_obs
  ) o
  WHERE day IS NOT NULL
  GROUP BY day, state
) d
