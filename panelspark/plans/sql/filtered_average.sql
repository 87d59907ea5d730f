-- Mean residential price over TX rows of 2023, and how many values it used.
SELECT avg(price_residential) AS avg_value, count(price_residential) AS n_values
FROM monthly_state_summary WHERE state = 'TX' AND year = 2023
