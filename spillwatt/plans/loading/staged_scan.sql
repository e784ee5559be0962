-- uses: stage_files
WITH cells AS (
  SELECT dataset, file_period, names, unnest(names) AS column_name, unnest(cells) AS cell,
         generate_subscripts(names, 1) AS n
  FROM file_rows SEMI JOIN stage_files USING (file_id)
)
SELECT
  dataset, column_name,
  (SELECT sum(staged_rows) FROM stage_files s WHERE s.dataset = c.dataset)::BIGINT AS row_count,
  count(cell) AS filled_rows,
  count(DISTINCT cell) AS distinct_values,
  count(DISTINCT file_period) FILTER (cell IS NOT NULL) AS filled_periods
FROM cells c
WHERE column_name <> '' AND n = list_position(names, column_name)
GROUP BY dataset, column_name
