-- Month-to-month spread of each state's price.
SELECT state, count(month_price) AS n_months, avg(month_price) AS mean_price,
       stddev_samp(month_price) AS stddev_price,
       CASE WHEN avg(month_price) <> 0 THEN stddev_samp(month_price) / avg(month_price) END AS cv
FROM (SELECT state, year, month, avg(price) AS month_price FROM monthly_state_summary GROUP BY 1, 2, 3) m
GROUP BY state
