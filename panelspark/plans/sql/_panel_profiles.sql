-- Panel rows with their generation profile: the largest fuel, earlier fuel on ties.
SELECT *,
       CASE WHEN greatest(generation_natural_gas, generation_coal, generation_nuclear, generation_solar,
                          generation_wind, generation_hydro) IS NULL THEN NULL
            WHEN generation_natural_gas = greatest(generation_natural_gas, generation_coal, generation_nuclear,
                 generation_solar, generation_wind, generation_hydro) THEN 'natural_gas'
            WHEN generation_coal = greatest(generation_natural_gas, generation_coal, generation_nuclear,
                 generation_solar, generation_wind, generation_hydro) THEN 'coal'
            WHEN generation_nuclear = greatest(generation_natural_gas, generation_coal, generation_nuclear,
                 generation_solar, generation_wind, generation_hydro) THEN 'nuclear'
            WHEN generation_solar = greatest(generation_natural_gas, generation_coal, generation_nuclear,
                 generation_solar, generation_wind, generation_hydro) THEN 'solar'
            WHEN generation_wind = greatest(generation_natural_gas, generation_coal, generation_nuclear,
                 generation_solar, generation_wind, generation_hydro) THEN 'wind'
            ELSE 'hydro' END AS profile
FROM monthly_state_summary
