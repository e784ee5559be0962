-- uses: file_headers
SELECT
  file_id, dataset, file_period, missing_columns,
  [n FOR n, i IN names
    IF n <> '' AND NOT list_contains(required, n) AND list_position(names, n) = i]
    AS extra_columns,
  valid
FROM file_headers
WHERE monthly
