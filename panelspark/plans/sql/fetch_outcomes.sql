-- Per weather request: ok or failed, pages and records returned, and the first failure.
SELECT request_id, station, window_start, window_end, status, pages, records, http_status, error
FROM _weather_request_outcomes
