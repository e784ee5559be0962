-- uses: series_readings, typed_samples
WITH own AS (
  SELECT
    id_subsistema AS subsystem, t::DATE AS day,
    avg(reading) FILTER (series_name = 'load') AS load_mw,
    avg(reading) FILTER (series_name = 'ear') AS stored_pct,
    avg(reading) FILTER (series_name = 'ena') AS inflow_mw,
    avg(reading) FILTER (series_name = 'cmo') AS marginal_cost,
    sum(reading) FILTER (series_name = 'interchange') AS sent
  FROM series_readings
  GROUP BY ALL
),
incoming AS (
  SELECT id_destino AS subsystem, t::DATE AS day, sum(reading) AS received
  FROM series_readings
  WHERE series_name = 'interchange'
  GROUP BY ALL
),
curtailed AS (
  SELECT id_subsistema AS subsystem, t::DATE AS day, sum(lost_mwh)::DOUBLE AS curtailed_mwh
  FROM typed_samples
  WHERE id_subsistema IS NOT NULL AND t IS NOT NULL
  GROUP BY ALL
)
SELECT
  subsystem, day, load_mw, stored_pct, inflow_mw, marginal_cost,
  coalesce(sent - received, sent, -received) AS net_export_mwh, curtailed_mwh
FROM (FROM own FULL JOIN curtailed USING (subsystem, day)) LEFT JOIN incoming USING (subsystem, day)
