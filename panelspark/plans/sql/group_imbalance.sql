-- Price by generation profile, flagged when any group is three or more times another.
SELECT profile, avg_price, n_rows, n_states,
       (max(n_rows) OVER () >= 3 * min(n_rows) OVER ()) OR (max(n_states) OVER () >= 3 * min(n_states) OVER ())
         AS imbalanced
FROM (SELECT profile, avg(price) AS avg_price, count(*) AS n_rows, count(DISTINCT state) AS n_states
      FROM _panel_profiles WHERE profile IS NOT NULL GROUP BY profile) g
