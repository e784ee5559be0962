-- uses: exact_plant_months, plant_samples
SELECT
  id_ons, source, month, samples,
  lost::DOUBLE AS curtailed_mwh, made::DOUBLE AS gen_observed_mwh, rate::DOUBLE AS curtailment_rate
FROM (SELECT id_ons, source, month, count(*) AS samples FROM plant_samples GROUP BY ALL)
JOIN exact_plant_months USING (id_ons, source, month)
