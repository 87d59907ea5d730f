-- Planned windows without a successful request, with attempts and the latest failure status.
SELECT g.station, g.state, g.window_start, g.window_end, coalesce(o.attempts, 0) AS attempts, o.last_status
FROM request_grid g
LEFT JOIN (
  SELECT station, window_start, window_end, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'ok') AS ok_requests,
         arg_max(http_status, failed_at) FILTER (WHERE status = 'failed') AS last_status
  FROM _weather_request_outcomes GROUP BY 1, 2, 3
) o ON o.station = g.station AND o.window_start = g.window_start AND o.window_end = g.window_end
WHERE coalesce(o.ok_requests, 0) = 0
