-- The rows staged after each of the two loads, with their month and energies.
-- uses: staged_by_run, csv_scan
SELECT
  *,
  replace(dataset, 'ons.curtailment_', '') AS source,
  strftime(TRY_CAST(trim(din_instante) AS TIMESTAMP), '%Y-%m') AS month,
  [TRY_CAST(TRY_CAST(v AS DOUBLE) AS DECIMAL(24, 9))
   FOR v IN [val_geracao, val_geracaoreferencia, val_geracaoreferenciafinal]] AS mw,
  coalesce(mw[1], 0) * if(dataset = 'ons.generation', 1, 0.5) AS made,
  if(cod_razaorestricao IS NULL, 0, greatest(coalesce(mw[3], mw[2], 0) * 0.5 - made, 0)) AS lost
FROM staged_by_run JOIN csv_scan USING (file_id)
