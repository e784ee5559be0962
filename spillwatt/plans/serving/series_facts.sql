-- uses: series_readings
SELECT
  table_name, id_subsistema AS subsystem,
  if(series_name = 'interchange', id_destino, NULL) AS to_subsystem, t AS reading_time,
  sum(reading * n) / sum(n) AS reading, sum(n)::BIGINT AS deliveries
FROM series_readings
JOIN (VALUES ('cmo', 'fact_cmo_hh'), ('pld', 'fact_pld'), ('load', 'fact_load_d'),
             ('ear', 'fact_ear_d'), ('ena', 'fact_ena_d'), ('interchange', 'fact_interchange_h'))
  known(series_name, table_name) USING (series_name)
GROUP BY ALL
