-- Mean price and temperature per state and calendar month across years.
SELECT state, month, avg(price) AS avg_price, avg(avg_temp_f) AS avg_temp_f, count(DISTINCT year) AS n_years
FROM monthly_state_summary GROUP BY state, month
