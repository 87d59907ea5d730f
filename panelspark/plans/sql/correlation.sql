-- Pearson's r of mean temperature and residential price over 2023 rows; NULL when undefined.
SELECT CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END
         AS correlation_coefficient,
       CAST(regr_count(y, x) AS BIGINT) AS n_pairs
FROM (SELECT CAST(avg_temp_f AS DOUBLE) AS x, CAST(price_residential AS DOUBLE) AS y
      FROM monthly_state_summary WHERE year = 2023) t
