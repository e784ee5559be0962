-- uses: typed_samples
SELECT
  source, id_ons, din_instante,
  actual_mw::DOUBLE AS generation_mw,
  possible_mw::DOUBLE AS baseline_mw,
  CASE WHEN settled_mw IS NOT NULL THEN 'final'
       WHEN provisional_mw IS NOT NULL THEN 'reference'
       ELSE 'none' END AS baseline_from
FROM typed_samples
