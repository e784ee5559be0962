-- uses: csv_scan
WITH revisions AS (
  SELECT
    dataset, file_period, file_id,
    lag(file_id) OVER (PARTITION BY dataset, file_period ORDER BY published_at, file_id)
      AS previous_file_id
  FROM file_headers
  WHERE valid AND dataset LIKE 'ons.curtailment%'
  QUALIFY previous_file_id IS NOT NULL
),
readings AS (
  SELECT
    *,
    [TRY_CAST(TRY_CAST(v AS DOUBLE) AS DECIMAL(24, 9))
     FOR v IN [val_geracao, val_geracaoreferencia, val_geracaoreferenciafinal]] AS mw,
    coalesce(mw[3], mw[2], 0) - coalesce(mw[1], 0) AS shortfall_mw
  FROM csv_scan
),
energies AS (
  SELECT
    file_id, id_ons,
    round(sum(if(cod_razaorestricao IS NOT NULL AND shortfall_mw > 0, shortfall_mw, 0)) * 0.5, 3)
      AS mwh
  FROM readings
  WHERE id_ons IS NOT NULL
  GROUP BY ALL
),
earlier AS (SELECT r.*, id_ons, mwh
  FROM revisions r JOIN energies e ON e.file_id = r.previous_file_id),
later AS (SELECT r.*, id_ons, mwh FROM revisions r JOIN energies USING (file_id))
SELECT
  dataset, file_period, file_id, previous_file_id, id_ons,
  earlier.mwh::DOUBLE AS old_mwh, later.mwh::DOUBLE AS new_mwh,
  (coalesce(later.mwh, 0) - coalesce(earlier.mwh, 0))::DOUBLE AS delta_mwh
FROM earlier FULL JOIN later USING (dataset, file_period, file_id, previous_file_id, id_ons)
WHERE earlier.mwh IS DISTINCT FROM later.mwh
