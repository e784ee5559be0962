-- The mart after one load of everything (loads = 1),
-- and after an early and a late load (loads = 2).
-- uses: two_loads, csv_scan
WITH staged AS (
  SELECT 1 AS loads, dataset, late.file_id FROM two_loads
  UNION ALL
  SELECT 2, dataset, if(late.valid, late.file_id, early.file_id) FROM two_loads
),
readings AS (
  SELECT
    *,
    replace(dataset, 'ons.curtailment_', '') AS source,
    strftime(trim(din_instante)::TIMESTAMP, '%Y-%m') AS month,
    [TRY_CAST(TRY_CAST(v AS DOUBLE) AS DECIMAL(24, 9))
     FOR v IN [val_geracao, val_geracaoreferencia, val_geracaoreferenciafinal]] AS mw,
    coalesce(mw[1], 0) AS actual_mw,
    coalesce(mw[3], mw[2], 0) - actual_mw AS shortfall_mw
  FROM staged JOIN csv_scan USING (file_id)
),
totals AS (
  SELECT
    loads, id_ons, max(ceg) AS ceg, min(nom_usina) AS plant_name, source,
    min(id_subsistema) AS subsystem, min(nom_subsistema) AS subsystem_name,
    min(id_estado) AS uf, min(nom_estado) AS uf_name, month,
    sum(if(cod_razaorestricao IS NOT NULL AND shortfall_mw > 0, shortfall_mw, 0)) AS lost,
    sum(actual_mw) AS made
  FROM readings
  WHERE id_ons IS NOT NULL
  GROUP BY loads, id_ons, source, month
)
SELECT
  c.* EXCLUDE (lost, made),
  round(c.lost * 0.5, 3)::DOUBLE AS curtailed_mwh,
  round(c.made * 0.5, 3)::DOUBLE AS gen_observed_mwh,
  round(g.made, 3)::DOUBLE AS generation_mwh,
  round(if(c.lost + c.made > 0, c.lost / (c.lost + c.made), NULL)::DECIMAL(30, 13), 4)::DOUBLE
    AS curtailment_rate
FROM totals c
LEFT JOIN (FROM totals WHERE source = 'ons.generation') g USING (loads, id_ons, month)
WHERE c.source <> 'ons.generation'
