-- The mean readable value per series, region, destination and time, and how many values it had.
SELECT series_name, id_subsistema, id_destino, t, avg(v) AS reading, count(*) AS n
FROM (
  SELECT *, TRY_CAST(trim(din_instante) AS TIMESTAMP) AS t, TRY_CAST(val_medida AS DOUBLE) AS v
  FROM subsystem_series
)
WHERE id_subsistema IS NOT NULL AND t IS NOT NULL AND isfinite(v)
GROUP BY ALL
