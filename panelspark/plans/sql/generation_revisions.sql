-- Generation records published with different values in different loads.
SELECT state, year, month, sectorid, fueltypeid, count(DISTINCT generation) AS n_values,
       first(generation ORDER BY ingested_at ASC, generation DESC) AS first_value,
       first(generation ORDER BY ingested_at DESC, generation DESC) AS latest_value,
       min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded
FROM clean_generation
GROUP BY state, year, month, sectorid, fueltypeid HAVING count(DISTINCT generation) > 1
