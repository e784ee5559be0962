-- uses: typed_samples, typed_generation, series_readings
WITH entries AS (
  SELECT id_subsistema AS subsystem, t, coalesce(read_mw, 0) AS made FROM typed_generation
  UNION ALL BY NAME
  SELECT id_subsistema AS subsystem, t, lost_mwh FROM typed_samples
  UNION ALL BY NAME
  SELECT unnest([id_subsistema, id_destino]) AS subsystem, t, unnest([reading, -reading]) AS sent
  FROM series_readings
  WHERE series_name = 'interchange'
)
SELECT
  subsystem, date_trunc('hour', t) AS hour_start, sum(made)::DOUBLE AS generation_mwh,
  sum(sent) AS net_export_mwh, sum(lost_mwh)::DOUBLE AS curtailed_mwh,
  generation_mwh - coalesce(net_export_mwh, 0) AS demand_mwh
FROM entries
WHERE subsystem IS NOT NULL AND t IS NOT NULL
GROUP BY subsystem, hour_start
