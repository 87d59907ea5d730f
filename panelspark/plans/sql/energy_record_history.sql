-- Versions of each price and generation record: runs of successive loads with one value.
WITH loads AS (
  SELECT 'prices' AS feed, state, year, month, sectorid, CAST(NULL AS VARCHAR) AS fueltypeid, ingested_at,
         CAST(max(price) AS DECIMAL(15,3)) AS value
  FROM clean_prices GROUP BY ALL
  UNION ALL
  SELECT 'generation', state, year, month, sectorid, fueltypeid, ingested_at, max(generation) FROM clean_generation GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY feed, state, year, month, sectorid, fueltypeid ORDER BY ingested_at)
          - row_number() OVER (PARTITION BY feed, state, year, month, sectorid, fueltypeid, value ORDER BY ingested_at) AS island
  FROM loads
), versions AS (
  SELECT feed, state, year, month, sectorid, fueltypeid, value, count(*) AS loads, min(ingested_at) AS valid_from
  FROM numbered GROUP BY feed, state, year, month, sectorid, fueltypeid, value, island
)
SELECT feed, state, year, month, sectorid, fueltypeid,
       row_number() OVER (PARTITION BY feed, state, year, month, sectorid, fueltypeid ORDER BY valid_from) AS version,
       value, loads, valid_from,
       lead(valid_from) OVER (PARTITION BY feed, state, year, month, sectorid, fueltypeid ORDER BY valid_from) AS valid_to
FROM versions
