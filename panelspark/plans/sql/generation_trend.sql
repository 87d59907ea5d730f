-- Total generation per month and fuel across areas.
SELECT year, month, fuel, CAST(sum(v) AS DECIMAL(38,3)) AS total, count(*) AS n_states
FROM (
  SELECT year, month, 'natural_gas' AS fuel, generation_natural_gas AS v FROM generation_wide
  UNION ALL SELECT year, month, 'coal', generation_coal FROM generation_wide
  UNION ALL SELECT year, month, 'nuclear', generation_nuclear FROM generation_wide
  UNION ALL SELECT year, month, 'solar', generation_solar FROM generation_wide
  UNION ALL SELECT year, month, 'wind', generation_wind FROM generation_wide
  UNION ALL SELECT year, month, 'hydro', generation_hydro FROM generation_wide
) u
WHERE v IS NOT NULL
GROUP BY year, month, fuel
