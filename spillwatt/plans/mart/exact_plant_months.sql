-- The mart's curtailment side in exact decimals, before and after rounding.
-- uses: typed_samples
SELECT
  id_ons, source, month,
  max(ceg) AS ceg, min(nom_usina) AS plant_name,
  min(id_subsistema) AS subsystem, min(nom_subsistema) AS subsystem_name,
  min(id_estado) AS uf, min(nom_estado) AS uf_name,
  sum(lost_mwh) AS lost_sum, sum(made_mwh) AS made_sum,
  round(lost_sum, 3) AS lost, round(made_sum, 3) AS made,
  round(if(lost_sum + made_sum > 0, lost_sum / (lost_sum + made_sum), NULL)::DECIMAL(30, 13), 4)
    AS rate
FROM typed_samples
WHERE id_ons <> ''
GROUP BY id_ons, source, month
