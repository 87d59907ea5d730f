-- Per state, Pearson's r of wind speed to wind output, rain to hydro and daily highs to solar.
SELECT state, pair,
       CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END
         AS correlation_coefficient,
       CAST(regr_count(y, x) AS BIGINT) AS n_pairs
FROM (
  SELECT w.state, 'wind' AS pair, CAST(w.avg_wind_speed_mph AS DOUBLE) AS x, CAST(g.generation_wind AS DOUBLE) AS y
  FROM weather_monthly w JOIN generation_wide g USING (state, year, month)
  UNION ALL
  SELECT w.state, 'hydro', CAST(w.total_precipitation_inches AS DOUBLE), CAST(g.generation_hydro AS DOUBLE)
  FROM weather_monthly w JOIN generation_wide g USING (state, year, month)
  UNION ALL
  SELECT w.state, 'solar', CAST(w.avg_temp_max_f AS DOUBLE), CAST(g.generation_solar AS DOUBLE)
  FROM weather_monthly w JOIN generation_wide g USING (state, year, month)
) t
GROUP BY state, pair
