-- Typed generation: decimal(15,3) from plain-number text, strict yyyy-MM periods.
SELECT period, state, state_description, sectorid, sector_description, fueltypeid,
       fuel_type_description, generation, generation_units, ingested_at, source, period_date,
       CAST(year(period_date) AS INTEGER) AS year, CAST(month(period_date) AS INTEGER) AS month,
       CAST(current_timestamp AS TIMESTAMP) AS transformed_at
FROM (
  SELECT period, location AS state, state_description, sectorid, sector_description, fueltypeid,
         fuel_type_description,
         CASE WHEN regexp_full_match(generation, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(generation AS DECIMAL(15,3)) END AS generation,
         generation_units, timezone('UTC', ingested_at) AS ingested_at, source,
         CASE WHEN regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN TRY_CAST(period || '-01' AS DATE) END AS period_date
  FROM generation_feed
) t
WHERE generation IS NOT NULL AND period_date IS NOT NULL
