-- Each state's yearly mean price beside the previous year's, and the percent change.
WITH y AS (SELECT state, year, avg(price) AS avg_price FROM monthly_state_summary GROUP BY state, year)
SELECT y.state, y.year, y.avg_price, p.avg_price AS prev_avg_price,
       CASE WHEN p.avg_price <> 0 THEN 100.0 * (y.avg_price - p.avg_price) / p.avg_price END AS pct_change
FROM y LEFT JOIN y p ON p.state = y.state AND p.year = y.year - 1
