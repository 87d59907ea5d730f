-- The first ten panel rows by state, year, month and price.
SELECT CAST(row_number() OVER (ORDER BY state, year, month, price) AS INTEGER) AS rank, state, year, month, price
FROM monthly_state_summary ORDER BY state, year, month, price LIMIT 10
