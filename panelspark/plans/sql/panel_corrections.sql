-- Panel values that differ from the newest row of the record behind them, and repeated panel rows.
WITH newest AS (
  SELECT state, year, month, CASE sectorid WHEN 'ALL' THEN 'price' WHEN 'RES' THEN 'price_residential' WHEN 'COM' THEN 'price_commercial'
           WHEN 'IND' THEN 'price_industrial' WHEN 'TRA' THEN 'price_transportation' WHEN 'OTH' THEN 'price_other' END AS measure,
         CAST(last(price ORDER BY ingested_at, price) AS DECIMAL(25,3)) AS right_value
  FROM clean_prices WHERE sectorid IN ('ALL', 'RES', 'COM', 'IND', 'TRA', 'OTH') GROUP BY state, year, month, sectorid
  UNION ALL
  SELECT state, year, month, CASE fueltypeid WHEN 'NG' THEN 'generation_natural_gas' WHEN 'COL' THEN 'generation_coal' WHEN 'NUC' THEN 'generation_nuclear'
           WHEN 'SUN' THEN 'generation_solar' WHEN 'WND' THEN 'generation_wind' WHEN 'HYC' THEN 'generation_hydro' END,
         CAST(last(generation ORDER BY ingested_at, generation) AS DECIMAL(25,3))
  FROM clean_generation WHERE sectorid = '99' AND fueltypeid IN ('NG', 'COL', 'NUC', 'SUN', 'WND', 'HYC') GROUP BY state, year, month, fueltypeid
), tall AS (
  SELECT state, year, month, m.measure, count(*) AS panel_rows, max(m.value) AS panel_value
  FROM (SELECT state, year, month, unnest([
          {'measure': 'price', 'value': CAST(price AS DECIMAL(25,3))},
          {'measure': 'price_residential', 'value': CAST(price_residential AS DECIMAL(25,3))},
          {'measure': 'price_commercial', 'value': CAST(price_commercial AS DECIMAL(25,3))},
          {'measure': 'price_industrial', 'value': CAST(price_industrial AS DECIMAL(25,3))},
          {'measure': 'price_transportation', 'value': CAST(price_transportation AS DECIMAL(25,3))},
          {'measure': 'price_other', 'value': CAST(price_other AS DECIMAL(25,3))},
          {'measure': 'generation_natural_gas', 'value': CAST(generation_natural_gas AS DECIMAL(25,3))},
          {'measure': 'generation_coal', 'value': CAST(generation_coal AS DECIMAL(25,3))},
          {'measure': 'generation_nuclear', 'value': CAST(generation_nuclear AS DECIMAL(25,3))},
          {'measure': 'generation_solar', 'value': CAST(generation_solar AS DECIMAL(25,3))},
          {'measure': 'generation_wind', 'value': CAST(generation_wind AS DECIMAL(25,3))},
          {'measure': 'generation_hydro', 'value': CAST(generation_hydro AS DECIMAL(25,3))}]) AS m
        FROM monthly_state_summary WHERE state IS NOT NULL) x
  GROUP BY state, year, month, m.measure
)
SELECT t.state, t.year, t.month, t.measure, t.panel_rows, t.panel_value, n.right_value
FROM tall t LEFT JOIN newest n USING (state, year, month, measure)
WHERE t.panel_value IS DISTINCT FROM n.right_value OR (t.measure = 'price' AND t.panel_rows > 1)
