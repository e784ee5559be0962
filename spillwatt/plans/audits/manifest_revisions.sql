-- uses: manifest_scan
WITH loads AS (
  SELECT
    *,
    sha256 <> lag(sha256) OVER (PARTITION BY source, period ORDER BY line_no) AS changed,
    line_no > min(line_no) OVER (PARTITION BY source, period, sha256) AS seen_before
  FROM manifest_scan
  WHERE source IS NOT NULL AND period IS NOT NULL AND sha256 IS NOT NULL
)
SELECT
  source, period, count(*) AS loads, count(DISTINCT sha256) AS versions,
  count(*) FILTER (changed) AS changes, count(*) FILTER (changed AND seen_before) AS reverts,
  arg_max_null("rows", line_no) - arg_min_null("rows", line_no) AS row_growth
FROM loads
GROUP BY ALL
