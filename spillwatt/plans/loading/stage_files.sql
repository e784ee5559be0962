-- uses: file_versions
SELECT
  dataset, file_period, file_id, if(valid, 'staged', 'quarantined') AS status, missing_columns,
  if(valid, kept, NULL) AS staged_rows,
  (SELECT count(*)
    FROM published_lines l WHERE l.file_id = v.file_id) - staged_rows AS dropped_lines
FROM file_versions v
WHERE is_last AND monthly
