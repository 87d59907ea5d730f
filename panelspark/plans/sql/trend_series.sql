-- Mean all-sector price and states per month, in time order.
SELECT year, month, avg(price) AS avg_price, count(DISTINCT state) AS n_states
FROM monthly_state_summary GROUP BY year, month ORDER BY year, month
