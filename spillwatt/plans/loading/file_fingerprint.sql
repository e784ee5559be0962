WITH every_line AS (
  SELECT file_id, NULL AS line_id, header_line AS line_text FROM published_files
  UNION ALL
  SELECT file_id, line_id, line_text FROM published_lines
),
contents AS (
  SELECT
    file_id, dataset, file_period,
    coalesce(string_agg(line_text || if(crlf, chr(13), '') || chr(10),
      '' ORDER BY line_id NULLS FIRST), '')
      AS content
  FROM published_files JOIN every_line USING (file_id)
  GROUP BY ALL
)
SELECT
  file_id, dataset, file_period, sha256(content) AS sha256, strlen(content) AS bytes,
  strlen(content) - strlen(replace(content, chr(10), '')) AS "rows"
FROM contents
