-- First and last period and row count of typed prices, generation and daily weather.
SELECT 'prices' AS feed, min(period_date) AS first_period, max(period_date) AS last_period, count(*) AS rows FROM clean_prices
UNION ALL
SELECT 'generation', min(period_date), max(period_date), count(*) FROM clean_generation
UNION ALL
SELECT 'weather', min(date), max(date), count(*) FROM weather_daily
