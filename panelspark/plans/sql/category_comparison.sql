-- Mean all-sector price per state in 2023.
SELECT state, avg(price) AS avg_price, count(*) AS n_rows
FROM monthly_state_summary WHERE year = 2023 GROUP BY state
