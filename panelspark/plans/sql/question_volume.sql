-- Per UTC day: questions, sessions, statements the guard refused, and charts drawn.
SELECT CAST(timezone('UTC', q.asked_at) AS DATE) AS day, count(*) AS questions,
       count(DISTINCT q.session_id) AS sessions,
       count(*) FILTER (WHERE g.verdict <> 'query') AS refused,
       count(*) FILTER (WHERE c.drawn) AS charts
FROM question_log q JOIN sql_guard g USING (question_id) JOIN chart_spec_parse c USING (question_id)
GROUP BY 1
