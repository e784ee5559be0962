-- uses: two_loads
WITH runs AS (
  SELECT 1 AS run_no, dataset, NULL AS known, early AS seen FROM two_loads
  UNION ALL SELECT 2, dataset, early.sha256, late FROM two_loads
  UNION ALL SELECT 3, dataset, late.sha256, late FROM two_loads
)
SELECT
  run_no, dataset,
  count(seen.sha256) FILTER (seen.sha256 IS DISTINCT FROM known) AS ok,
  count(*) FILTER (seen.sha256 = known) AS skipped,
  count(*) FILTER (seen.sha256 IS NULL) AS absent,
  count(*) FILTER (seen.valid) AS staged,
  count(*) FILTER (NOT seen.valid) AS quarantined
FROM runs
GROUP BY ALL
