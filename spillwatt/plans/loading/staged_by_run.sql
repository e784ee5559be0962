-- The file version whose rows are staged for each period after the early and after the late load.
-- uses: two_loads
SELECT run_no, dataset, file_period, v.file_id, v.file_url AS url, v.sha256,
  v.sha256 <> late.sha256 AS stale
FROM (SELECT *, if(run_no = 2 AND late.valid, late, early) AS v
      FROM (SELECT *, unnest([1, 2]) AS run_no FROM two_loads))
WHERE v.valid
