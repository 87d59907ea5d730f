-- Record count and reported total of every archived page; NULL when the body is not a JSON object.
SELECT page_id, feed, request_id, page_offset, http_status, parsed,
       CASE WHEN parsed THEN CAST(CASE WHEN json_type(body, lpath) = 'ARRAY' THEN json_array_length(body, lpath) ELSE 0 END AS INTEGER) END AS records,
       CASE WHEN parsed THEN TRY_CAST(json_extract_string(body, tpath) AS BIGINT) END AS reported_total
FROM (
  SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parsed,
         CASE WHEN feed = 'noaa_weather' THEN '$.results' ELSE '$.response.data' END AS lpath,
         CASE WHEN feed = 'noaa_weather' THEN '$.metadata.resultset.count' ELSE '$.response.total' END AS tpath
  FROM feed_pages
) p
