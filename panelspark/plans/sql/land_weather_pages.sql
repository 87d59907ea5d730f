-- Raw observations from every successful weather page, with the asked station's state.
SELECT t.request_id, json_extract_string(r, '$.date') AS date, json_extract_string(r, '$.datatype') AS datatype,
       json_extract_string(r, '$.station') AS station, json_extract_string(r, '$.attributes') AS attributes,
       TRY_CAST(json_extract(r, '$.value') AS DOUBLE) AS value, s.state, 'NOAA' AS source,
       CAST(current_timestamp AS TIMESTAMP) AS ingested_at
FROM (
  SELECT request_id, station AS asked, unnest(json_extract(body, '$.results[*]')) AS r
  FROM feed_pages WHERE feed = 'noaa_weather' AND http_status = 200 AND coalesce(json_valid(body), false)
) t
LEFT JOIN (SELECT station, min(state) AS state FROM stations GROUP BY station) s ON s.station = t.asked
