-- Every examined EIA page with records fetched, running count, total and why paging stopped.
SELECT request_id, feed, page_offset, fetched, running, reported_total, stop_reason
FROM _generation_page_decisions
