-- Rows, distinct rows and repeated rows of each raw feed.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM (
  SELECT 'price_feed' AS table_name, (SELECT count(*) FROM price_feed) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM price_feed)) AS distinct_rows
  UNION ALL
  SELECT 'generation_feed', (SELECT count(*) FROM generation_feed),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM generation_feed))
  UNION ALL
  SELECT 'weather_obs', (SELECT count(*) FROM weather_obs),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_obs))
) t
