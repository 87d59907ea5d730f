-- Every listed station with each half-year window from 2020 to 2026-06-14, the last clipped.
SELECT station, state, window_start, least(CAST(window_start + INTERVAL 6 MONTH - INTERVAL 1 DAY AS DATE), DATE '2026-06-14') AS window_end
FROM (SELECT station, state, CAST(unnest(generate_series(DATE '2020-01-01', DATE '2026-06-14', INTERVAL 6 MONTH)) AS DATE) AS window_start
      FROM stations) g
