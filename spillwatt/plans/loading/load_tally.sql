-- uses: ingest_files
SELECT dataset, count(url) AS ok, 0::BIGINT AS skipped, count(*) - count(url) AS absent
FROM ingest_files
GROUP BY dataset
