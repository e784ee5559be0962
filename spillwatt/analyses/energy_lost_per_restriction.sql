-- How often is each region restricted, and how much energy does one restricted half hour cost?
-- Sample counts come from staging and energies from the mart.
WITH samples AS (
  SELECT 'wind' AS source, id_ons, cod_razaorestricao FROM staged_curtailment_wind
  UNION ALL
  SELECT 'solar', id_ons, cod_razaorestricao FROM staged_curtailment_solar
),
counts AS (
  SELECT source, id_ons, count(*) AS samples, count_if(cod_razaorestricao <> '') AS restricted
  FROM samples
  GROUP BY source, id_ons
),
plants AS (
  SELECT source, id_ons, coalesce(min(subsystem), '?') AS subsystem, sum(curtailed_mwh) AS mwh
  FROM mart_plant_monthly
  GROUP BY source, id_ons
)
SELECT
  subsystem,
  source,
  count(*) AS plants,
  sum(samples) AS samples,
  sum(restricted) AS restricted_samples,
  round(sum(mwh), 3) AS curtailed_mwh,
  try_divide(sum(mwh), sum(restricted)) AS mwh_per_restricted_sample
FROM plants JOIN counts USING (source, id_ons)
GROUP BY subsystem, source
