-- uses: csv_scan
WITH periods AS (
  SELECT
    dataset, file_period, count(*) AS versions, count(*) FILTER (NOT valid) AS quarantined_versions,
    arg_max(file_id, (published_at, file_id)) FILTER (valid) AS staged_file_id
  FROM file_headers
  WHERE monthly
  GROUP BY ALL
)
SELECT periods.*, count(file_id) AS staged_rows, count(DISTINCT id_ons) AS plants
FROM periods LEFT JOIN csv_scan ON file_id = staged_file_id
GROUP BY ALL
