-- Mean price per year (as text) and generation profile.
SELECT CAST(year AS VARCHAR) AS year, profile, avg(price) AS avg_price, count(DISTINCT state) AS n_states
FROM _panel_profiles WHERE profile IS NOT NULL GROUP BY 1, 2
