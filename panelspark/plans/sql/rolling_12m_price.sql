-- Trailing twelve-calendar-month mean of each state's monthly price.
SELECT state, year, month, month_price,
       avg(month_price) OVER w AS rolling_avg, CAST(count(month_price) OVER w AS INTEGER) AS months_used
FROM (SELECT state, year, month, avg(price) AS month_price, year * 12 + month - 1 AS m
      FROM monthly_state_summary GROUP BY state, year, month) t
WINDOW w AS (PARTITION BY state ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
