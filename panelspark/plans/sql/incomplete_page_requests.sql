-- EIA requests whose last examined page shows that records are missing, and where to resume.
SELECT feed, request_id, reason, http_status, records, reported_total,
       page_offset + CASE WHEN reason = 'missing_pages' THEN page_size ELSE 0 END AS resume_offset
FROM (
  SELECT d.feed, d.request_id, p.http_status, d.running AS records, t.reported_total, d.page_offset, p.page_size,
         CASE WHEN p.http_status <> 200 THEN 'http_error' WHEN d.stop_reason = 'exhausted' THEN 'missing_pages'
              WHEN t.reported_total > d.running THEN 'below_total' END AS reason
  FROM page_stop_reconcile d
  JOIN feed_pages p ON p.request_id = d.request_id AND p.page_offset = d.page_offset AND p.feed = d.feed
  JOIN (SELECT request_id, max(page_offset) AS last_offset, arg_max(reported_total, page_offset) AS reported_total
        FROM page_stop_reconcile GROUP BY request_id) t ON t.request_id = d.request_id AND t.last_offset = d.page_offset
) x
WHERE reason IS NOT NULL
