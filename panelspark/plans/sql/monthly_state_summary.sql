-- The 28-column serving panel: ALL rows as the spine, weather and fuels left-joined by key.
SELECT p.state, p.year, p.month, p.price, p.price_units, p.price_residential, p.price_commercial,
       p.price_industrial, p.price_transportation, p.price_other,
       w.avg_temp_max_f, w.avg_temp_min_f, w.avg_temp_f, w.highest_temp_f, w.lowest_temp_f,
       w.total_precipitation_inches, w.total_snowfall_inches, w.avg_wind_speed_mph,
       w.days_with_precipitation, w.days_with_snow, w.ingested_at,
       CAST(current_timestamp AS TIMESTAMP) AS transformed_at,
       g.generation_natural_gas, g.generation_coal, g.generation_nuclear, g.generation_solar,
       g.generation_wind, g.generation_hydro
FROM sector_prices_wide p
LEFT JOIN weather_monthly w ON p.state = w.state AND p.year = w.year AND p.month = w.month
LEFT JOIN generation_wide g ON p.state = g.state AND p.year = g.year AND p.month = g.month
