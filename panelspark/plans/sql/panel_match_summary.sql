-- Per year, panel rows without a weather, generation or sector-price match, by key presence.
SELECT p.year, count(*) AS rows,
       count(*) FILTER (WHERE w.state IS NULL) AS without_weather,
       count(*) FILTER (WHERE g.state IS NULL) AS without_generation,
       count(*) FILTER (WHERE s.state IS NULL) AS without_sector_prices
FROM monthly_state_summary p
LEFT JOIN weather_monthly w ON w.state = p.state AND w.year = p.year AND w.month = p.month
LEFT JOIN generation_wide g ON g.state = p.state AND g.year = p.year AND g.month = p.month
LEFT JOIN (SELECT DISTINCT state, year, month FROM clean_prices
           WHERE sectorid IN ('RES', 'COM', 'IND', 'TRA', 'OTH')) s
       ON s.state = p.state AND s.year = p.year AND s.month = p.month
GROUP BY p.year
