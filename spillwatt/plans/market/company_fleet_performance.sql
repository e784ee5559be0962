-- uses: capacity_factor_monthly, plant_owner_bridge, dim_plant
WITH powers AS (
  SELECT ceg, month, sum(installed) AS installed, sum(operational) AS operational
  FROM (
    SELECT
      *, strftime(TRY_CAST(trim(din_instante) AS TIMESTAMP), '%Y-%m') AS month,
      TRY_CAST(val_potenciainstalada AS DOUBLE) AS installed,
      TRY_CAST(val_dispoperacional AS DOUBLE) AS operational
    FROM availability_hourly
  )
  WHERE id_ons <> '' AND installed > 0
    AND isfinite(installed + operational + TRY_CAST(val_dispsincronizada AS DOUBLE))
  GROUP BY ALL
)
SELECT
  cnpj, plant_type, month, count(*) AS plants, coalesce(sum(w * mw), 0) AS owned_mw,
  sum(w * generation_mwh) AS generation_mwh,
  sum(w * generation_mwh) FILTER (mw > 0) / sum(w * mw * reported_hours) AS capacity_factor,
  sum(w * operational) / sum(w * installed) AS availability
FROM (SELECT *, if(capacity_mw > 0, capacity_mw::DOUBLE, NULL) AS mw FROM capacity_factor_monthly)
JOIN (SELECT ceg, coalesce(plant_type, '?') AS plant_type FROM dim_plant) USING (ceg)
JOIN (SELECT ceg, cnpj, ownership_pct::DOUBLE / 100 AS w FROM plant_owner_bridge) USING (ceg)
LEFT JOIN powers USING (ceg, month)
GROUP BY ALL
