-- Cleaned generated SQL and its verdict: missing, multiple statements, query or not a query.
SELECT question_id, clean_sql, verdict, verdict = 'query' AS is_query FROM (
  SELECT question_id, clean_sql,
         CASE WHEN clean_sql IS NULL OR clean_sql = '' THEN 'missing'
              WHEN regexp_matches(regexp_replace(regexp_replace(clean_sql, '''(?:[^'']|'''')*''', '', 'g'),
                                                 '"(?:[^"]|"")*"', '', 'g'), ';\s*\S') THEN 'multiple_statements'
              WHEN upper(regexp_extract(clean_sql, '^([A-Za-z_]+)', 1)) IN ('SELECT', 'WITH') THEN 'query'
              ELSE 'not_a_query' END AS verdict
  FROM (SELECT question_id,
               regexp_replace(replace(replace(replace(sql_text, '≥', '>='), '≤', '<='), '≠', '!='), '^\s+|\s+$', '', 'g') AS clean_sql
        FROM question_log) c
) v
