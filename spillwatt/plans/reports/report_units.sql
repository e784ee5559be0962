-- uses: exact_plant_months
SELECT
  id_ons, source, month,
  round(lost * 0.001, 1)::DOUBLE AS curtailed_gwh,
  round(made * 0.001, 1)::DOUBLE AS observed_gwh,
  round(rate * 100, 1)::DOUBLE AS curtailment_pct
FROM exact_plant_months
