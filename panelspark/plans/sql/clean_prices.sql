-- Typed prices: decimal(10,2) from plain-number text, strict yyyy-MM periods; NULL or bad rows out.
SELECT period, state, state_description, sectorid, sector_name, price, price_units, ingested_at,
       source, period_date, CAST(year(period_date) AS INTEGER) AS year,
       CAST(month(period_date) AS INTEGER) AS month, CAST(current_timestamp AS TIMESTAMP) AS transformed_at
FROM (
  SELECT period, stateid AS state, state_description, sectorid, sector_name,
         CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(price AS DECIMAL(10,2)) END AS price,
         price_units, timezone('UTC', ingested_at) AS ingested_at, source,
         CASE WHEN regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN TRY_CAST(period || '-01' AS DATE) END AS period_date
  FROM price_feed
) t
WHERE price IS NOT NULL AND period_date IS NOT NULL
