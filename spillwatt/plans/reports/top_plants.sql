-- uses: exact_plant_months
SELECT
  (row_number() OVER (ORDER BY lost DESC, id_ons, source))::INT AS position,
  id_ons, plant_name, source, subsystem_name, uf, month,
  round(lost * 0.001, 1)::DOUBLE AS curtailed_gwh, round(rate * 100, 1)::DOUBLE AS curtailment_pct
FROM (SELECT * FROM exact_plant_months QUALIFY month = max(month) OVER ())
QUALIFY position <= 20
