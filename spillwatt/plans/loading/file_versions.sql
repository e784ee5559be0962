-- Each file version with its fingerprint and kept rows. is_last marks a period's last version, and
-- was_last the one that was last when 2026-04-01 began.
-- uses: file_rows, file_fingerprint
SELECT
  *,
  (SELECT count(*) FROM file_rows r WHERE r.file_id = h.file_id) AS kept,
  row_number() OVER newest_first = 1 AS is_last,
  published_at < '2026-04-01'
    AND count(*) FILTER (published_at < '2026-04-01') OVER newest_first = 1 AS was_last
FROM file_headers h JOIN file_fingerprint USING (file_id, dataset, file_period)
WINDOW newest_first AS (PARTITION BY dataset, file_period ORDER BY published_at DESC, file_id DESC)
