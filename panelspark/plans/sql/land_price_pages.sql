-- Raw price rows: pages in offset order up to an empty or failed page (not taken) or a short page (taken).
SELECT request_id, page_offset,
       json_extract_string(r, '$.period') AS period, json_extract_string(r, '$.stateid') AS stateid,
       json_extract_string(r, '$.stateDescription') AS state_description,
       json_extract_string(r, '$.sectorid') AS sectorid, json_extract_string(r, '$.sectorName') AS sector_name,
       json_extract_string(r, '$.price') AS price, json_extract_string(r, '$."price-units"') AS price_units,
       'EIA' AS source, CAST(current_timestamp AS TIMESTAMP) AS ingested_at
FROM (
  SELECT p.request_id, p.page_offset, unnest(json_extract(p.body, '$.response.data[*]')) AS r
  FROM feed_pages p JOIN (
    SELECT page_id FROM (
      SELECT *, min(CASE WHEN empty OR fetched < page_size THEN seq END) OVER (PARTITION BY request_id) AS first_stop
      FROM _eia_page_facts WHERE feed = 'eia_prices'
    ) s WHERE NOT empty AND (first_stop IS NULL OR seq <= first_stop)
  ) d ON d.page_id = p.page_id
) t
