-- uses: union_sources, dim_plant
SELECT
  subsystem,
  (SELECT nom_subsistema FROM union_sources WHERE id_subsistema = subsystem AND nom_subsistema <> ''
   GROUP BY nom_subsistema ORDER BY count(*) DESC, nom_subsistema LIMIT 1) AS subsystem_name,
  (SELECT count(*) FROM union_sources WHERE id_subsistema = subsystem) AS samples,
  count(ceg) AS registered_plants,
  sum(capacity_mw)::DECIMAL(22, 3) AS capacity_mw
FROM (SELECT subsystem FROM dim_plant UNION SELECT id_subsistema FROM union_sources)
LEFT JOIN dim_plant USING (subsystem)
WHERE subsystem <> ''
GROUP BY subsystem
