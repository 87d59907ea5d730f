-- Herfindahl index of each state-month's fuel mix, where output is positive and no fuel negative.
SELECT state, year, month,
       (g1 / tot) ^ 2 + (g2 / tot) ^ 2 + (g3 / tot) ^ 2 + (g4 / tot) ^ 2 + (g5 / tot) ^ 2 + (g6 / tot) ^ 2 AS hhi,
       CAST((g1 > 0)::INT + (g2 > 0)::INT + (g3 > 0)::INT + (g4 > 0)::INT + (g5 > 0)::INT + (g6 > 0)::INT AS INTEGER) AS fuels_used
FROM (
  SELECT state, year, month, g1, g2, g3, g4, g5, g6, g1 + g2 + g3 + g4 + g5 + g6 AS tot
  FROM (SELECT state, year, month,
               CAST(coalesce(generation_natural_gas, 0) AS DOUBLE) AS g1, CAST(coalesce(generation_coal, 0) AS DOUBLE) AS g2,
               CAST(coalesce(generation_nuclear, 0) AS DOUBLE) AS g3, CAST(coalesce(generation_solar, 0) AS DOUBLE) AS g4,
               CAST(coalesce(generation_wind, 0) AS DOUBLE) AS g5, CAST(coalesce(generation_hydro, 0) AS DOUBLE) AS g6
        FROM generation_wide) v
) t
WHERE tot > 0 AND least(g1, g2, g3, g4, g5, g6) >= 0
