-- Per year, Pearson's r between the renewable share of generation and the all-sector price.
SELECT year,
       CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END
         AS correlation_coefficient,
       CAST(regr_count(y, x) AS BIGINT) AS n_pairs
FROM (
  SELECT year, CAST(price AS DOUBLE) AS y,
         CASE WHEN coalesce(generation_natural_gas, generation_coal, generation_nuclear, generation_solar,
                            generation_wind, generation_hydro) IS NOT NULL AND tot > 0
              THEN CAST(ren AS DOUBLE) / CAST(tot AS DOUBLE) END AS x
  FROM (SELECT *, coalesce(generation_natural_gas, 0) + coalesce(generation_coal, 0) + coalesce(generation_nuclear, 0)
                  + coalesce(generation_solar, 0) + coalesce(generation_wind, 0) + coalesce(generation_hydro, 0) AS tot,
               coalesce(generation_solar, 0) + coalesce(generation_wind, 0) + coalesce(generation_hydro, 0) AS ren
        FROM monthly_state_summary) p
) t
GROUP BY year
