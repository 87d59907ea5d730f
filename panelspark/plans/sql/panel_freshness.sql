-- Latest month per area in typed prices, typed generation, daily weather and the panel.
SELECT state, last_price_month, last_generation_month, last_weather_day, last_panel_month,
       CAST(datediff('month', date_trunc('month', last_weather_day), last_price_month) AS INTEGER) AS weather_months_behind
FROM (SELECT state, max(period_date) AS last_price_month FROM clean_prices GROUP BY state) p
FULL JOIN (SELECT state, max(period_date) AS last_generation_month FROM clean_generation GROUP BY state) g USING (state)
FULL JOIN (SELECT state, max(date) AS last_weather_day FROM weather_daily GROUP BY state) w USING (state)
FULL JOIN (SELECT state, max(make_date(year, month, 1)) AS last_panel_month FROM monthly_state_summary GROUP BY state) s USING (state)
