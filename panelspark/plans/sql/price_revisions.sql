-- Price records published with different prices in different loads.
SELECT state, year, month, sectorid, count(DISTINCT price) AS n_prices,
       first(price ORDER BY ingested_at ASC, price DESC) AS first_price,
       first(price ORDER BY ingested_at DESC, price DESC) AS latest_price,
       min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded
FROM clean_prices WHERE sectorid IS NOT NULL
GROUP BY state, year, month, sectorid HAVING count(DISTINCT price) > 1
