-- Per EIA page in offset order: records fetched, emptiness, first-record key, total, running count, repeat flag.
SELECT *, sum(fetched) OVER (PARTITION BY request_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_all,
       first_key IS NOT NULL AND count(first_key) OVER (PARTITION BY request_id, first_key ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS is_repeat
FROM (
  SELECT page_id, feed, request_id, page_offset, page_size, fetched, fetched = 0 AS empty,
         CASE WHEN fetched > 0 THEN array_to_string(list_transform(list_sort(json_keys(first_rec)),
              lambda k: k || '=' || coalesce(json_extract_string(first_rec, '$."' || k || '"'), '<null>')), chr(1)) END AS first_key,
         reported_total,
         row_number() OVER (PARTITION BY request_id ORDER BY page_offset, page_id) AS seq
  FROM (
    SELECT *,
           CASE WHEN http_status = 200 AND coalesce(json_valid(body), false)
                     AND json_type(body, '$.response.data') = 'ARRAY'
                THEN CAST(json_array_length(body, '$.response.data') AS INTEGER) ELSE 0 END AS fetched,
           CASE WHEN coalesce(json_valid(body), false) THEN json_extract(body, '$.response.data[0]') END AS first_rec,
           CASE WHEN coalesce(json_valid(body), false) THEN TRY_CAST(json_extract_string(body, '$.response.total') AS BIGINT) END AS reported_total
    FROM feed_pages WHERE feed IN ('eia_prices', 'eia_generation')
  ) p
) f
