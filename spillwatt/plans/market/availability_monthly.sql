WITH hours AS (
  SELECT
    id_ons, TRY_CAST(trim(din_instante) AS TIMESTAMP) AS t,
    TRY_CAST(val_potenciainstalada AS DOUBLE) AS installed,
    TRY_CAST(val_dispoperacional AS DOUBLE) AS operational,
    TRY_CAST(val_dispsincronizada AS DOUBLE) AS connected,
    installed > 0 AND isfinite(installed + operational + connected) AS usable
  FROM availability_hourly
)
SELECT
  id_ons, strftime(t, '%Y-%m') AS month, count(*) AS samples,
  count(*) FILTER (usable) AS usable_samples,
  sum(operational) FILTER (usable) / sum(installed) FILTER (usable) AS availability,
  sum(connected) FILTER (usable) / sum(installed) FILTER (usable) AS synchronized_share,
  count(DISTINCT t) FILTER (usable) - count(DISTINCT t) FILTER (usable AND operational > 0)
    AS outage_hours
FROM hours
WHERE id_ons <> '' AND t IS NOT NULL
GROUP BY ALL
