-- Raw rows that cannot be typed, with feed and reason.
SELECT feed, reason, area, period_text, measure_text FROM (
  SELECT 'prices' AS feed,
         CASE WHEN NOT coalesce(regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN 'bad_period'
              WHEN price IS NOT NULL AND NOT (regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   AND TRY_CAST(price AS DECIMAL(10,2)) IS NOT NULL) THEN 'bad_measure' END AS reason,
         stateid AS area, period AS period_text, price AS measure_text
  FROM price_feed
  UNION ALL
  SELECT 'generation',
         CASE WHEN NOT coalesce(regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN 'bad_period'
              WHEN generation IS NOT NULL AND NOT (regexp_full_match(generation, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   AND TRY_CAST(generation AS DECIMAL(15,3)) IS NOT NULL) THEN 'bad_measure' END,
         location, period, generation
  FROM generation_feed
  UNION ALL
  SELECT 'weather',
         CASE WHEN NOT coalesce(regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL, false) THEN 'bad_date' END,
         state, date, CAST(NULL AS VARCHAR)
  FROM weather_obs
) r
WHERE reason IS NOT NULL
