-- The 2023 pairs of mean temperature and residential price beside their overall coefficient.
SELECT p.state, p.year, p.month, p.avg_temp_f, p.price_residential, c.correlation_coefficient
FROM monthly_state_summary p, correlation c
WHERE p.year = 2023 AND p.avg_temp_f IS NOT NULL AND p.price_residential IS NOT NULL
