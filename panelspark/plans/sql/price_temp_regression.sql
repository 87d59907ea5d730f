-- Per state, the least-squares line of all-sector price on mean temperature.
SELECT state,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) END AS intercept,
       CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0
            THEN power(greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))), 2) END
         AS r_squared,
       CAST(regr_count(y, x) AS BIGINT) AS n_pairs
FROM (SELECT state, CAST(avg_temp_f AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y FROM monthly_state_summary) t
GROUP BY state
