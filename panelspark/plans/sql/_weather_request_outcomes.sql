-- Per weather request: status, pages, records of successful pages, and its first failing page.
SELECT request_id, station, window_start, window_end,
       CASE WHEN failing IS NULL THEN 'ok' ELSE 'failed' END AS status, pages, records,
       failing.http_status AS http_status, failing.error AS error, failing.fetched_at AS failed_at
FROM (
  SELECT request_id, min(station) AS station, min(window_start) AS window_start, min(window_end) AS window_end,
         CAST(count(*) AS INTEGER) AS pages,
         CAST(sum(CASE WHEN http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body, '$.results') = 'ARRAY'
                       THEN json_array_length(body, '$.results') ELSE 0 END) AS BIGINT) AS records,
         min(CASE WHEN http_status <> 200 THEN {'page_offset': page_offset, 'page_id': page_id, 'http_status': http_status,
                                                'error': error, 'fetched_at': timezone('UTC', fetched_at)} END) AS failing
  FROM feed_pages WHERE feed = 'noaa_weather' GROUP BY request_id
) g
