-- SQL for each question that begins with a template's pattern: templates are written out for every pair of terms.
WITH asked AS (
  SELECT question_id, trim(regexp_replace(lower(strip_accents(question)), '\s+', ' ', 'g')) AS q FROM question_log
), terms AS (
  SELECT trim(regexp_replace(lower(strip_accents(term)), '\s+', ' ', 'g')) AS term, arg_min(column_name, term_id) AS column_name
  FROM measure_terms GROUP BY 1
), written AS (
  SELECT template_id, trim(regexp_replace(lower(strip_accents(pattern)), '\s+', ' ', 'g')) AS pattern, sql_template FROM question_templates
), one AS (
  SELECT template_id, replace(pattern, '{measure}', term) AS pattern, replace(sql_template, '{measure}', column_name) AS sql
  FROM written JOIN terms ON contains(pattern, '{measure}')
  UNION ALL SELECT template_id, pattern, sql_template FROM written WHERE NOT contains(pattern, '{measure}')
), both_terms AS (
  SELECT template_id, replace(pattern, '{measure2}', term) AS pattern, replace(sql, '{measure2}', column_name) AS sql
  FROM one JOIN terms ON contains(pattern, '{measure2}')
  UNION ALL SELECT * FROM one WHERE NOT contains(pattern, '{measure2}')
), regexes AS (
  SELECT template_id, sql, split_part(pattern, '{', 1) AS head,
         '^' || replace(replace(regexp_escape(pattern), '\{state\}', '([a-z0-9]+)'), '\{year\}', '([0-9]{4})') || '(\s.*)?$' AS regex,
         strpos(pattern, '{state}') AS s, strpos(pattern, '{year}') AS y
  FROM both_terms
), matches AS (
  SELECT question_id, template_id,
         replace(replace(sql, '{state}', CASE WHEN s = 0 THEN '' ELSE upper(regexp_replace(q, regex, CASE WHEN y > 0 AND y < s THEN '\2' ELSE '\1' END)) END),
                 '{year}', CASE WHEN y = 0 THEN '' ELSE regexp_replace(q, regex, CASE WHEN s > 0 AND s < y THEN '\2' ELSE '\1' END) END) AS sql
  FROM asked JOIN regexes ON starts_with(q, head) AND regexp_matches(q, regex)
)
SELECT question_id, min(template_id) AS template_id, arg_min(sql, template_id) AS generated_sql
FROM asked LEFT JOIN matches USING (question_id) GROUP BY question_id
