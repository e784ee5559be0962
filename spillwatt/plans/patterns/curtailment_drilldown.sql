-- uses: exact_plant_months
SELECT
  month,
  CASE grouping(subsystem, uf, id_ons)
    WHEN 0 THEN 'plant' WHEN 1 THEN 'state' WHEN 3 THEN 'subsystem' ELSE 'sector' END AS level,
  subsystem, uf, id_ons, count(DISTINCT id_ons) AS plants,
  sum(lost)::DOUBLE AS curtailed_mwh, sum(made)::DOUBLE AS gen_observed_mwh,
  if(sum(lost + made) > 0, sum(lost) / sum(lost + made), NULL) AS curtailment_rate
FROM (
  SELECT * REPLACE (coalesce(subsystem, '?') AS subsystem, coalesce(uf, '?') AS uf)
  FROM exact_plant_months
  WHERE month IS NOT NULL
)
GROUP BY month, ROLLUP (subsystem, uf, id_ons)
