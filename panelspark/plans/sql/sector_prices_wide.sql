-- Every ALL row beside the summed sector prices of its state-month.
SELECT a.state, a.year, a.month, a.price, a.price_units,
       s.price_residential, s.price_commercial, s.price_industrial, s.price_transportation, s.price_other
FROM (SELECT state, year, month, price, price_units FROM clean_prices WHERE sectorid = 'ALL') a
LEFT JOIN (
  SELECT state, year, month,
         CAST(sum(price) FILTER (WHERE sectorid = 'RES') AS DECIMAL(20,2)) AS price_residential,
         CAST(sum(price) FILTER (WHERE sectorid = 'COM') AS DECIMAL(20,2)) AS price_commercial,
         CAST(sum(price) FILTER (WHERE sectorid = 'IND') AS DECIMAL(20,2)) AS price_industrial,
         CAST(sum(price) FILTER (WHERE sectorid = 'TRA') AS DECIMAL(20,2)) AS price_transportation,
         CAST(sum(price) FILTER (WHERE sectorid = 'OTH') AS DECIMAL(20,2)) AS price_other
  FROM clean_prices GROUP BY state, year, month
) s ON a.state = s.state AND a.year = s.year AND a.month = s.month
