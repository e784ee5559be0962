-- Which 20 plants were curtailed most in the mart's latest month?
WITH newest AS (
  SELECT max(month) AS month FROM mart_plant_monthly
),
worst AS (
  SELECT *
  FROM mart_plant_monthly SEMI JOIN newest USING (month)
  ORDER BY curtailed_mwh DESC, id_ons, source
  LIMIT 20
)
SELECT
  row_number() OVER (ORDER BY curtailed_mwh DESC, id_ons, source) AS position,
  id_ons, plant_name, source, subsystem_name, uf, month,
  -- Rounding before the change of unit decides halves on the stored decimal digits.
  round(round(curtailed_mwh, -2) / 1000, 1) AS curtailed_gwh,
  round(round(curtailment_rate, 3) * 100, 1) AS curtailment_pct
FROM worst
