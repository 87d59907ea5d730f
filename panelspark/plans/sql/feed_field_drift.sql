-- Fields of the records in successful pages, beside the fields that landing takes.
WITH bodies AS (
  SELECT feed, timezone('UTC', fetched_at) AS fetched_at,
         CASE WHEN feed = 'noaa_weather' THEN json_extract(body, '$.results') ELSE json_extract(body, '$.response.data') END AS data
  FROM feed_pages WHERE http_status = 200 AND json_valid(body) AND feed IN ('eia_prices', 'eia_generation', 'noaa_weather')
), records AS (
  SELECT feed, fetched_at, unnest(CAST(data AS JSON[])) AS record FROM bodies WHERE json_type(data) = 'ARRAY'
), fields AS (
  SELECT feed, fetched_at, unnest(json_keys(record)) AS field, record FROM records WHERE json_type(record) = 'OBJECT'
), typed AS (
  SELECT feed, fetched_at, field, json_type(json_extract(record, '$."' || field || '"')) AS t FROM fields
), named AS (
  SELECT feed, fetched_at, field, CASE WHEN t IN ('ARRAY', 'OBJECT', 'BOOLEAN') THEN lower(t) WHEN t = 'VARCHAR' THEN 'string'
                                       WHEN t <> 'NULL' THEN 'number' END AS type FROM typed
), seen AS (
  SELECT feed, field, count(*) AS present, count(type) AS non_null, string_agg(DISTINCT type, ',' ORDER BY type) AS types,
         min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
  FROM named GROUP BY feed, field
), declared AS (
  SELECT 'eia_prices' AS feed, unnest(['period', 'stateid', 'stateDescription', 'sectorid', 'sectorName', 'price', 'price-units']) AS field
  UNION ALL SELECT 'eia_generation', unnest(['period', 'location', 'stateDescription', 'sectorid', 'sectorDescription', 'fueltypeid',
                                             'fuelTypeDescription', 'generation', 'generation-units'])
  UNION ALL SELECT 'noaa_weather', unnest(['date', 'datatype', 'station', 'attributes', 'value'])
)
SELECT feed, field, d.field IS NOT NULL AS declared, coalesce(r.records, 0) AS records, coalesce(present, 0) AS present,
       coalesce(non_null, 0) AS non_null, types, first_seen, last_seen
FROM seen FULL JOIN declared d USING (feed, field) LEFT JOIN (SELECT feed, count(*) AS records FROM records GROUP BY feed) r USING (feed)
