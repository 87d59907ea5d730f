-- Generation stop rules (empty, repeat, total, short) per EIA page, up to the stopping page.
SELECT page_id, request_id, feed, page_offset, fetched,
       CAST(CASE WHEN stop_reason IN ('empty', 'repeat') THEN running_all - fetched ELSE running_all END AS BIGINT) AS running,
       reported_total,
       CASE WHEN first_stop IS NULL AND seq = last_seq THEN 'exhausted' ELSE stop_reason END AS stop_reason,
       coalesce(stop_reason NOT IN ('empty', 'repeat'), true) AS taken
FROM (
  SELECT *, min(CASE WHEN stop_reason IS NOT NULL THEN seq END) OVER (PARTITION BY request_id) AS first_stop,
         max(seq) OVER (PARTITION BY request_id) AS last_seq
  FROM (
    SELECT *, CASE WHEN empty THEN 'empty' WHEN is_repeat THEN 'repeat'
                   WHEN reported_total IS NOT NULL AND running_all >= reported_total THEN 'total'
                   WHEN fetched < page_size THEN 'short' END AS stop_reason
    FROM _eia_page_facts
  ) a
) b
WHERE first_stop IS NULL OR seq <= first_stop
