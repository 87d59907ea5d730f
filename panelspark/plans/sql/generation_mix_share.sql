-- Each state-month's six fuels as shares of their total.
SELECT state, year, month, tot AS total_generation,
       CASE WHEN generation_natural_gas IS NOT NULL AND tot > 0 THEN CAST(generation_natural_gas AS DOUBLE) / tot END AS share_natural_gas,
       CASE WHEN generation_coal IS NOT NULL AND tot > 0 THEN CAST(generation_coal AS DOUBLE) / tot END AS share_coal,
       CASE WHEN generation_nuclear IS NOT NULL AND tot > 0 THEN CAST(generation_nuclear AS DOUBLE) / tot END AS share_nuclear,
       CASE WHEN generation_solar IS NOT NULL AND tot > 0 THEN CAST(generation_solar AS DOUBLE) / tot END AS share_solar,
       CASE WHEN generation_wind IS NOT NULL AND tot > 0 THEN CAST(generation_wind AS DOUBLE) / tot END AS share_wind,
       CASE WHEN generation_hydro IS NOT NULL AND tot > 0 THEN CAST(generation_hydro AS DOUBLE) / tot END AS share_hydro
FROM (SELECT *, CAST(coalesce(generation_natural_gas, 0) + coalesce(generation_coal, 0) + coalesce(generation_nuclear, 0)
                     + coalesce(generation_solar, 0) + coalesce(generation_wind, 0) + coalesce(generation_hydro, 0) AS DOUBLE) AS tot
      FROM generation_wide) g
