-- uses: file_versions
SELECT dataset, file_period, file_id, missing_columns, sha256, bytes
FROM file_versions
WHERE is_last AND monthly AND NOT valid
