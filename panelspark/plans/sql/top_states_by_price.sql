-- The most expensive states per year, ranks up to five with ties sharing a rank.
SELECT year, rank, state, avg_price FROM (
  SELECT year, state, avg_price, CAST(rank() OVER (PARTITION BY year ORDER BY avg_price DESC) AS INTEGER) AS rank
  FROM (SELECT year, state, avg(price) AS avg_price FROM monthly_state_summary GROUP BY year, state) s
  WHERE avg_price IS NOT NULL
) r WHERE rank <= 5
