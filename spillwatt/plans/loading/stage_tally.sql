-- uses: stage_files, two_loads
SELECT
  dataset,
  count(*) FILTER (status = 'staged') AS staged,
  count(*) FILTER (status = 'quarantined') AS quarantined
FROM (SELECT DISTINCT dataset FROM two_loads) LEFT JOIN stage_files USING (dataset)
GROUP BY dataset
