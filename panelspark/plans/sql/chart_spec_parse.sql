-- Whether each stored chart spec draws, and its chart type and columns.
SELECT question_id, drawn, CASE WHEN drawn THEN parts[1] END AS chart_type,
       CASE WHEN drawn THEN parts[2] END AS x_column, CASE WHEN drawn THEN parts[3] END AS y_column,
       CASE WHEN drawn AND len(parts) = 4 THEN parts[4] END AS group_column
FROM (
  SELECT question_id, parts,
         coalesce((len(parts) = 4 AND parts[1] = 'grouped_bar')
                  OR (len(parts) = 3 AND parts[1] IN ('line', 'bar', 'scatter')), false) AS drawn
  FROM (SELECT question_id, string_split(chart_spec, ':') AS parts FROM question_log) s
) p
