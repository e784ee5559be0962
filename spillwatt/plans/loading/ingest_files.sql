-- uses: two_loads
SELECT
  dataset, file_period, if(late.file_id IS NULL, 'absent', 'ok') AS status,
  late.file_url AS url, late.sha256, late.bytes, late."rows"
FROM two_loads
