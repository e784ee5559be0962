-- uses: exact_plant_months, exact_generation_months
SELECT
  id_ons, month, made::DOUBLE AS observed_mwh, metered::DOUBLE AS generation_mwh,
  (metered - made)::DOUBLE AS gap_mwh,
  CASE WHEN metered IS NULL THEN 'curtailment_only'
       WHEN made IS NULL THEN 'generation_only'
       WHEN abs(metered - made) <= 0.05 * abs(made) THEN 'agree'
       ELSE 'differ' END AS status
FROM (SELECT id_ons, month, sum(made) AS made FROM exact_plant_months GROUP BY ALL)
FULL JOIN exact_generation_months USING (id_ons, month)
WHERE id_ons <> '' AND month IS NOT NULL
