-- uses: exact_plant_months
SELECT
  id_ons, source, month, ceg, plant_name, subsystem, subsystem_name, uf, uf_name,
  lost_sum::DOUBLE AS curtailed_mwh, made_sum::DOUBLE AS gen_observed_mwh
FROM exact_plant_months
