-- Curtailment samples with their time t, and their powers and energies as exact decimals.
-- uses: union_sources
SELECT
  *,
  TRY_CAST(trim(din_instante) AS TIMESTAMP) AS t,
  strftime(t, '%Y-%m') AS month,
  coalesce(cod_razaorestricao, '') <> '' AS is_restricted,
  TRY_CAST(TRY_CAST(val_geracao AS DOUBLE) AS DECIMAL(24, 9)) AS read_mw,
  TRY_CAST(TRY_CAST(val_geracaoreferencia AS DOUBLE) AS DECIMAL(24, 9)) AS provisional_mw,
  TRY_CAST(TRY_CAST(val_geracaoreferenciafinal AS DOUBLE) AS DECIMAL(24, 9)) AS settled_mw,
  coalesce(read_mw, 0) AS actual_mw,
  coalesce(settled_mw, provisional_mw, 0) AS possible_mw,
  actual_mw * 0.5 AS made_mwh,
  if(is_restricted AND possible_mw > actual_mw, possible_mw - actual_mw, 0) * 0.5 AS lost_mwh
FROM union_sources
