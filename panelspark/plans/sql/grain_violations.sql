-- State-months with more than one panel row.
SELECT state, year, month, count(*) AS rows FROM monthly_state_summary
GROUP BY state, year, month HAVING count(*) > 1
