-- uses: exact_plant_months, exact_generation_months
SELECT
  id_ons, ceg, plant_name, source, subsystem, subsystem_name, uf, uf_name, month,
  lost::DOUBLE AS curtailed_mwh, made::DOUBLE AS gen_observed_mwh,
  metered::DOUBLE AS generation_mwh, rate::DOUBLE AS curtailment_rate
FROM exact_plant_months LEFT JOIN exact_generation_months USING (id_ons, month)
