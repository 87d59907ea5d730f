-- Residential price in months with and without snow days, with the imbalance flag.
SELECT snow_group, avg_price_residential, n_rows, n_states,
       (max(n_rows) OVER () >= 3 * min(n_rows) OVER ()) OR (max(n_states) OVER () >= 3 * min(n_states) OVER ())
         AS imbalanced
FROM (SELECT CASE WHEN days_with_snow > 0 THEN 'snow' ELSE 'no_snow' END AS snow_group,
             avg(price_residential) AS avg_price_residential, count(*) AS n_rows, count(DISTINCT state) AS n_states
      FROM monthly_state_summary WHERE days_with_snow IS NOT NULL GROUP BY 1) g
