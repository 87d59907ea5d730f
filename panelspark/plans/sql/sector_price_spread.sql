-- Residential minus industrial price per panel row, and their ratio.
SELECT state, year, month, price_residential - price_industrial AS spread,
       CASE WHEN price_industrial <> 0 THEN CAST(price_residential AS DOUBLE) / CAST(price_industrial AS DOUBLE) END AS ratio
FROM monthly_state_summary
WHERE price_residential IS NOT NULL AND price_industrial IS NOT NULL
