-- The five newest typed price records.
SELECT CAST(row_number() OVER (ORDER BY period_date DESC, state ASC, sectorid ASC NULLS LAST, price DESC) AS INTEGER) AS rank,
       period_date, state, sectorid, price
FROM clean_prices ORDER BY period_date DESC, state ASC, sectorid ASC NULLS LAST, price DESC LIMIT 5
