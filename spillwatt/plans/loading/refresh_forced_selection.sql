-- uses: two_loads
SELECT
  dataset, file_period,
  (early.file_id IS NOT NULL)::BIGINT + forced::BIGINT AS manifest_records,
  if(forced, late.sha256, early.sha256) AS sha256,
  if(forced AND late.valid, late.kept, coalesce(early.kept, 0)) AS staged_rows
FROM (
  SELECT
    *,
    dataset = 'ons.curtailment_wind' AND file_period >= '2026-01'
      AND late.file_id IS NOT NULL AS forced
  FROM two_loads
)
WHERE manifest_records > 0
