-- All-sector generation of the six listed fuels, one row per state-month.
SELECT state, year, month,
       CAST(sum(generation) FILTER (WHERE fueltypeid = 'NG') AS DECIMAL(25,3)) AS generation_natural_gas,
       CAST(sum(generation) FILTER (WHERE fueltypeid = 'COL') AS DECIMAL(25,3)) AS generation_coal,
       CAST(sum(generation) FILTER (WHERE fueltypeid = 'NUC') AS DECIMAL(25,3)) AS generation_nuclear,
       CAST(sum(generation) FILTER (WHERE fueltypeid = 'SUN') AS DECIMAL(25,3)) AS generation_solar,
       CAST(sum(generation) FILTER (WHERE fueltypeid = 'WND') AS DECIMAL(25,3)) AS generation_wind,
       CAST(sum(generation) FILTER (WHERE fueltypeid = 'HYC') AS DECIMAL(25,3)) AS generation_hydro
FROM clean_generation
WHERE sectorid = '99' AND fueltypeid IN ('NG', 'COL', 'NUC', 'SUN', 'WND', 'HYC')
GROUP BY state, year, month
