-- Sampled plants, and register entries (without source), with the plain form of their names.
-- uses: union_sources, dim_plant
SELECT
  *,
  nullif(trim(regexp_replace(
    translate(lower(plant_name), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), '[^a-z0-9]+', ' ', 'g')),
    '') AS plain
FROM (
  SELECT source, id_ons, max(ceg) AS ceg, max(nom_usina) AS plant_name, max(id_estado) AS uf
  FROM union_sources
  WHERE id_ons <> ''
  GROUP BY source, id_ons
  UNION ALL
  SELECT NULL, NULL, ceg, plant_name, uf FROM dim_plant
)
