-- The full mart, compared with the mart of the periods before 2026-03.
-- uses: plant_monthly
WITH early_curtailment AS (
  SELECT id_ons, source, month, max(ceg) AS ceg, sum(lost_mwh) AS lost, sum(made_mwh) AS made
  FROM typed_samples
  WHERE id_ons <> '' AND file_period < '2026-03'
  GROUP BY id_ons, source, month
),
early_generation AS (
  SELECT id_ons, month, coalesce(sum(read_mw), 0) AS metered
  FROM typed_generation
  WHERE file_period < '2026-03'
  GROUP BY ALL
),
early AS (
  SELECT *, if(lost + made > 0, lost / (lost + made), NULL)::DECIMAL(30, 13) AS rate
  FROM early_curtailment LEFT JOIN early_generation USING (id_ons, month)
)
SELECT
  m.id_ons, m.source, m.month, m.ceg,
  curtailed_mwh, gen_observed_mwh, generation_mwh, curtailment_rate,
  CASE WHEN e.id_ons IS NULL THEN 'inserted'
       WHEN m.ceg IS DISTINCT FROM e.ceg
         OR curtailed_mwh <> round(lost, 3)::DOUBLE
         OR gen_observed_mwh <> round(made, 3)::DOUBLE
         OR generation_mwh IS DISTINCT FROM round(metered, 3)::DOUBLE
         OR curtailment_rate IS DISTINCT FROM round(rate, 4)::DOUBLE THEN 'updated'
       ELSE 'unchanged' END AS change
FROM plant_monthly m
LEFT JOIN early e
  ON m.id_ons = e.id_ons AND m.source = e.source AND m.month IS NOT DISTINCT FROM e.month
