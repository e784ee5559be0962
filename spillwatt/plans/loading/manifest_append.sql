-- uses: ingest_files
SELECT dataset AS source, file_period AS period, url, sha256, bytes, "rows", status
FROM ingest_files
WHERE status = 'ok'
