-- Fill rate and range of each panel measure column.
SELECT column_name, count(*) AS rows, count(v) AS non_null, min(v) AS min_value, max(v) AS max_value
FROM (
  SELECT * FROM (
    SELECT CAST(price AS DOUBLE) AS price, CAST(price_residential AS DOUBLE) AS price_residential,
           CAST(price_commercial AS DOUBLE) AS price_commercial, CAST(price_industrial AS DOUBLE) AS price_industrial,
           CAST(price_transportation AS DOUBLE) AS price_transportation, CAST(price_other AS DOUBLE) AS price_other,
           CAST(avg_temp_max_f AS DOUBLE) AS avg_temp_max_f, CAST(avg_temp_min_f AS DOUBLE) AS avg_temp_min_f,
           CAST(avg_temp_f AS DOUBLE) AS avg_temp_f, CAST(highest_temp_f AS DOUBLE) AS highest_temp_f,
           CAST(lowest_temp_f AS DOUBLE) AS lowest_temp_f,
           CAST(total_precipitation_inches AS DOUBLE) AS total_precipitation_inches,
           CAST(total_snowfall_inches AS DOUBLE) AS total_snowfall_inches,
           CAST(avg_wind_speed_mph AS DOUBLE) AS avg_wind_speed_mph,
           CAST(days_with_precipitation AS DOUBLE) AS days_with_precipitation,
           CAST(days_with_snow AS DOUBLE) AS days_with_snow,
           CAST(generation_natural_gas AS DOUBLE) AS generation_natural_gas, CAST(generation_coal AS DOUBLE) AS generation_coal,
           CAST(generation_nuclear AS DOUBLE) AS generation_nuclear, CAST(generation_solar AS DOUBLE) AS generation_solar,
           CAST(generation_wind AS DOUBLE) AS generation_wind, CAST(generation_hydro AS DOUBLE) AS generation_hydro
    FROM monthly_state_summary
  ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (price, price_residential, price_commercial,
    price_industrial, price_transportation, price_other, avg_temp_max_f, avg_temp_min_f, avg_temp_f,
    highest_temp_f, lowest_temp_f, total_precipitation_inches, total_snowfall_inches, avg_wind_speed_mph,
    days_with_precipitation, days_with_snow, generation_natural_gas, generation_coal, generation_nuclear,
    generation_solar, generation_wind, generation_hydro))
) u
GROUP BY column_name
